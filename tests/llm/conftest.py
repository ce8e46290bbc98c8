import pytest

# Made-up texts that every operator has to take: null, empty, blank, markup, odd characters, copies.
ODD_TEXTS = [None, "", " \n\t ", "one", "Two words", "ÉTÉ été ▁ <|endoftext|> 日本語 🎉", "a\nb\n\na\n", "x" * 5000,
             "same text in two rows", "same text in two rows"]


@pytest.fixture()
def odd_docs(spark):
    """Odd texts with null ids and sources, and columns whose names clash with those operators make."""
    rows = [(None if i == 4 else i, t, None if i % 3 else "s", "mine", 7) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score string, n_words int")


@pytest.fixture()
def docs_of(spark):
    """Builds a documents table from texts or (text, source) pairs, ids counting from 0."""
    def build(texts):
        pairs = [t if isinstance(t, tuple) else (t, "s") for t in texts]
        return spark.createDataFrame([(i, t, s) for i, (t, s) in enumerate(pairs)], "doc_id long, text string, source string")
    return build
