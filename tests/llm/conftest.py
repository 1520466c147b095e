import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id string, size string, kind string"


@pytest.fixture()
def make_docs(spark):
    """Builds a documents table from texts or (doc_id, text, source) rows, with extra columns of awkward names."""

    def make(rows):
        rows = [r if isinstance(r, tuple) else (i, r, f"s{i % 3}") for i, r in enumerate(rows)]
        full = [(i, t, "en", s, len(t or ""), "x", "y", None) for i, t, s in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make
