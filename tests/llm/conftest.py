import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"

#: Made up for the tests: odd texts that every corpus operator must take.
ODD_TEXTS = [
    (1, "one two three " * 40), (2, "one two three " * 40), (3, None), (4, ""), (5, " \n\t "),
    (6, "Ünïcode wörds, 東京 and 😀 emoji"), (7, "x" * 30_000), (8, "word " * 9_000), (None, "no id here"),
    (9, "a b"), (9, "a b"), (10, "line\nline\nline\n"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, repeated rows, very long texts, and extra columns named like operators' own."""
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in ODD_TEXTS], DOCUMENT)
    return docs.selectExpr("*", "1 as n_words", "2 as fp", "3 as content", "4 as span", "5 as spans")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def benchmark(spark):
    return spark.createDataFrame([(7, "One two THREE one two three one two three one two"), (8, None), (None, "no id")],
                                 "item_id long, text string")
