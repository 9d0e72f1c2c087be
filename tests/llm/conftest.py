import os

import pytest
from pyspark.sql import SparkSession

# Rows made up for the tests, with nulls, empty and long texts, repeated rows and a clashing column name.
ODD_TEXTS = [
    None, "", " \n\t ", "A.", "one two three", "Hello, WORLD!  it's 42 <|endoftext|> Ünïcödé ñandú\r\nnext line",
    "日本語 İstanbul Σας ́x", "x" * 3000, "word " * 6000, "same text with more than ten words in it, twice in the table",
    "same text with more than ten words in it, twice in the table", "1 2 3 4 5 6 7 8 9 10 11 12",
]


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession):
    rows = [(i, t, "en" if i % 2 else None, i, "clash", 1) for i, t in enumerate(ODD_TEXTS)]
    rows += [(None, "no id here", None, 0, "clash", 1), rows[5]]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, n_chars long, block string, row int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("doc_id = -5")
