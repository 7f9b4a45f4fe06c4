import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Build a documents table from texts, or from (doc_id, text) pairs; its extra columns carry names the jobs use too."""

    def build(texts, **columns):
        rows = [t if isinstance(t, tuple) else (k, t) for k, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, columns.get("lang", [None] * len(rows))[k], columns.get("source", ["s"] * len(rows))[k], 0, "x") for k, (i, t) in enumerate(rows)], DOCUMENTS + ", score string")

    return build
