import pytest


@pytest.fixture
def table(spark):
    """Builds a small table of documents; the texts in these tests are made up."""

    def build(rows, schema="doc_id long, text string"):
        return spark.createDataFrame(rows, schema)

    return build
