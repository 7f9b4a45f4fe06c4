import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ["flows", "flow_messages", "device_inventory", "inventory_pages", "ip_enrichment", "whois_lines",
          "lookup_answers", "dns_queries"]


def data_root(scale: str) -> str:
    """A table folder under TEST_DATA_DIR; 'odd' is its sibling folder of irregular rows."""
    base = os.environ["TEST_DATA_DIR"]
    if scale == "odd":
        return os.path.join(base, "odd") if os.path.isdir(os.path.join(base, "odd")) else os.path.join(os.path.dirname(base.rstrip("/")), "odd")
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="flowpulse-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("flowpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("flowpulse.warehouse", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck():
    import duckdb

    def connect(root: str):
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            path = os.path.join(root, f"{t}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        return con

    return connect
