"""One whole operating cycle: from landed raw data to stored tables to a report on labelled traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowpulse.operators import dimensions
from flowpulse.operators.dns_attribution import labelled_traffic
from flowpulse.operators.enrich import label_addresses
from flowpulse.plans.ingest import ingest_messages
from flowpulse.plans.lookups import report_rejects, sync_inventory
from flowpulse.plans.settings import period_for
from flowpulse.plans.storage import new_run_folder
from flowpulse.plans.tables import write_dns_table
from flowpulse.sources import dns, flow_messages, lookups, tables


def store_landed_data(spark: SparkSession, root: str, store: str, as_of) -> None:
    """Decode everything landed under ``root`` into the tables under ``store``; what can't be read is kept aside and reported."""
    answers = tables.read_table(spark, root, "lookup_answers")
    ingest_messages(tables.read_table(spark, root, "flow_messages"), f"{store}/flows", f"{store}/flow_quarantine")
    sync_inventory(tables.read_table(spark, root, "inventory_pages"), f"{store}/device_inventory", f"{store}/page_rejects")
    report_rejects(spark.read.parquet(f"{store}/page_rejects"))
    whois = lookups.parse_whois_lines(tables.read_table(spark, root, "whois_lines"))
    lookups.merge_all_lookups(whois, lookups.parse_asn_txt(answers), lookups.newest_ptr(answers), as_of).write.mode("append").parquet(f"{store}/ip_enrichment")
    write_dns_table(dns.normalize_dns_queries(tables.read_table(spark, root, "dns_queries")), f"{store}/dns_events")


def landed_data_to_report(spark: SparkSession, root: str) -> DataFrame:
    """Store what has landed, then report each source's traffic by the name its destinations are known by."""
    store = new_run_folder(spark, "cycle")
    store_landed_data(spark, root, store, period_for(spark).as_of)
    schema = flow_messages.decode_flows(tables.read_table(spark, root, "flow_messages")).schema
    flows = spark.read.schema(schema).parquet(f"{store}/flows")
    inventory = dimensions.inventory_current(tables.read_table(spark, store, "device_inventory"))
    external = dimensions.external_current(tables.read_table(spark, store, "ip_enrichment"))
    traffic = labelled_traffic(flows, tables.read_table(spark, store, "dns_events"), inventory, external, by=("src_addr",))
    named = label_addresses(traffic, "src_addr", "src", inventory)
    return named.select("src_addr", "src_name", "dst_addr", "dst_label", "dst_label_source", "bytes", "packets", "flows")
