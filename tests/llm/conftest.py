import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Makes a table of documents from texts, with ids from 0 and columns whose names operators use too."""

    def make(*texts, sources=None):
        rows = [(i, t, (sources or ["s"] * len(texts))[i], 1, "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, id int, lines string")

    return make
