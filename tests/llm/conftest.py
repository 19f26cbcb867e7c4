from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string"


@pytest.fixture(scope="module")
def odd(spark):
    """The small table with nulls, repeated rows and repeated keys."""
    return spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/odd/documents.parquet")


@pytest.fixture(scope="module")
def documents(spark):
    """Documents made up for the tests, with odd rows and a column whose name clashes with a result."""
    passage = "the quick brown fox jumps over the lazy dog while seven grey geese cross a wide cold river at dawn today"
    texts = [
        None, "", "   \n\t ", "one", "one", "Two WORDS", passage, passage.upper(), f"intro {passage} outro", "é ü ñ ß " * 5,
        "a\x0bb\x0cc\rd", "x" * 70000, "word, " * 30000, "don't stop İstanbul ﬁne <|endoftext|> 12ab", "line\nline\n\nline\nother line",
        passage + " and more text after it", "a b c d e " * 3 + "f g h i j k l m n o p",
    ]
    rows = [(i, t, "en", "made", len(t or ""), "no") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6], (None, "lost key", None, None, None, None)], SCHEMA).repartition(3)
