import pytest


@pytest.fixture(scope="session")
def awkward_docs(spark):
    """Texts made up for the tests: nulls, blanks, repeats, a long one, and columns named like results."""
    rows = [(1, None), (2, ""), (3, " \n "), (4, "one two"), (5, "one two"), (5, "one two"), (None, "one two"),
            (6, "word " * 20_000), (7, "x" * 5_000), (8, "▁ é 😀\t<s>  end \n")]
    return spark.createDataFrame([(i, t, "s", 0.5, "k") for i, t in rows],
                                 "doc_id long, text string, source string, score double, component_id string")
