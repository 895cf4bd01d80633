import pytest


@pytest.fixture()
def documents(spark):
    """Build a documents table from (id, text) rows, with columns whose names could clash."""

    def build(rows):
        rows = [(i, text, "en", "here", 0, "x", "y") for i, text in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, id string, fingerprint string")

    return build
