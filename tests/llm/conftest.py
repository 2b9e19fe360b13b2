import pytest


@pytest.fixture
def docs(spark):
    """A DataFrame of (doc_id, text) with further columns whose names the operators use themselves."""
    def make(rows):
        return spark.createDataFrame([(i, text, "x", 1, None) for i, text in rows],
                                     "doc_id long, text string, words string, n int, score double")
    return make
