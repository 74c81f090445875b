import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, copy string, id int, label string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (id, text) or (id, text, lang, source), with columns whose names operators use themselves."""

    def build(rows):
        full = [(r + (None, None))[:4] + (len(r[1] or ""), "c", 1, "x") for r in rows]
        return spark.createDataFrame(full, DOCUMENT)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up odd rows: null and empty texts, no letters, a repeated row, a null id and a very long text."""
    return [(1, None), (2, ""), (3, " \n\t "), (4, "12 34"), (5, "one two"), (5, "one two"), (None, "one two"),
            (6, "word " * 200_000)]
