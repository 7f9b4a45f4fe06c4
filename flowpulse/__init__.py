"""flowpulse: network-flow analytics on Spark DataFrames.

Flow records (NetFlow/IPFIX exported as JSON) are decoded into a day-partitioned
fact table, labelled from device inventory, external AS/PTR lookups and DNS logs,
rolled up into five-minute, hourly and daily tables, and reported on: top
talkers, new destinations, volume anomalies against learned baselines and data
freshness.

Sub-packages:

* ``functions``  - column expressions (address classes, time buckets, rounding)
* ``sources``    - readers and decoders for landed inputs
* ``operators``  - DataFrame -> DataFrame transformations (joins, rollups, reports)
* ``plans``      - runnable jobs that read tables, call operators and write results
* ``streaming``  - Structured Streaming ingest and rollup upkeep
"""

__version__ = "0.1.0"
