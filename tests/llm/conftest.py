import os

import pytest


@pytest.fixture(scope="session")
def vocabularies():
    """The folder of public tokenizer files."""
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def corpus(spark):
    """Documents made up for the tests: empty, NULL and odd texts, copies, a column whose name clashes."""
    long = " ".join(f"word{i % 97}x{i % 89}" for i in range(3000))
    rows = [
        (1, long, "a"), (2, long, None), (3, None, "b"), (4, "", "c"), (5, " \n \t", "d"), (6, "one", "e"),
        (7, "x" * 900, "f"), (8, "A\n \nb  c\x1c d \n  e\t\n", "g"), (9, long[:700] + " tail", "h"), (10, "é　ß ▁ 𝛼", None),
        (10, "é　ß ▁ 𝛼", None), (11, "Same line.\nOther\nSame line.\n\n\nOther", "k"), (12, "a b c d e f a b c d e x a b c d e f", "m"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(3)


@pytest.fixture(scope="session")
def nothing(corpus):
    return corpus.limit(0)
