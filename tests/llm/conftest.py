import os

import pytest

#: Empty, blank, repeated and very long texts, and one without letters. Made up for the tests.
ODD_TEXTS = [None, "", " \n\t ", "one", "one", "1234 5678 !!", "é ß İ Σ 漢字 " * 40, "word " * 30_000, "x" * 20_000]


@pytest.fixture(scope="session")
def odd(spark):
    """Odd texts with a null id, null columns, and columns named like those that operators use."""
    rows = [(i if i else None, text, None, None, "x", "y", 3) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, id string, key string, n_tokens int")


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
