import pytest


@pytest.fixture(scope="module")
def frame(spark):
    """Builds small document tables; every row is made up for its test."""
    def build(rows, extra=""):
        return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string" + extra)
    return build


# Null and empty texts, a long text, a repeated row, and a missing id, source and language.
ODD_ROWS = [(1, None, None, None), (2, "", "a", "en"), (3, "word " * 30_000, "b", None), (4, "one", "a", "en"),
            (4, "one", "a", "en"), (None, "no id here at all", "c", "fr"), (5, " \t\n", "b", "fr"), (6, "12 34!", "a", "en")]


@pytest.fixture(scope="module")
def odd(frame):
    """Odd rows with extra columns that bear names which operators use themselves."""
    return frame([(*r, True, 7) for r in ODD_ROWS], ", kept boolean, size int")
