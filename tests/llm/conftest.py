import pytest


@pytest.fixture()
def documents(spark):
    """Builds a documents table of made-up rows ``(doc_id, text, source)``, with extra columns of clashing names."""

    def build(rows):
        full = [(i, text, source, 1, "x", "y") for i, text, source in rows]
        return spark.createDataFrame(full, "doc_id long, text string, source string, size int, fp string, row string")

    return build
