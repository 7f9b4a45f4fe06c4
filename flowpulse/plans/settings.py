"""Default parameters of the packaged jobs.

Jobs take an explicit clock (``as_of``) instead of reading the wall clock, so a
report can be replayed and input stamped after ``as_of`` is ignored.  The
defaults describe the standard reporting period of the bundled data set; every
job accepts its own values, and a Spark setting overrides the default clock:

* ``flowpulse.as_of`` - report clock (ISO-8601, UTC)
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from flowpulse.functions.timeparts import parse_instant
from flowpulse.operators.rollups import BucketWindow


@dataclass(frozen=True)
class ReportPeriod:
    as_of: str = "2026-03-11T00:00:00Z"          # report clock
    baseline_as_of: str = "2026-03-10T23:59:59Z"  # clock of the baseline report (inside the last hour)
    since: str = "2026-03-01T00:00:00Z"          # start of the report range [since, until)
    until: str = "2026-03-11T00:00:00Z"
    day_since: str = "2026-03-10T00:00:00Z"      # last-day dashboards: [day_since, until)
    wallboard_since: str = "2026-03-10T18:00:00Z"  # six-hour wallboard: [wallboard_since, until)
    device: str = "10.250.0.15"                  # device of the drill-down dashboard

    @property
    def bucket_window(self) -> BucketWindow:
        return BucketWindow(self.since, self.until)


DEFAULT_PERIOD = ReportPeriod()

ROLLUP_LOOKBACK_5M_HOURS = 36
ROLLUP_LOOKBACK_1H_DAYS = 14
ROLLUP_LOOKBACK_1D_DAYS = 60
FLOW_RETENTION_DAYS = 7


def period_ending(as_of: str) -> ReportPeriod:
    """The standard ranges (ten days, last day, last six hours) up to another report clock."""
    end = parse_instant(as_of)

    def before(**length) -> str:
        return (end - timedelta(**length)).isoformat()

    return ReportPeriod(as_of=end.isoformat(), baseline_as_of=before(seconds=1), since=before(days=10), until=end.isoformat(),
                        day_since=before(days=1), wallboard_since=before(hours=6))


def period_for(spark) -> ReportPeriod:
    """The default period, or the one that ends at ``flowpulse.as_of`` when that is set."""
    as_of = spark.conf.get("flowpulse.as_of", None)
    return period_ending(as_of) if as_of else DEFAULT_PERIOD
