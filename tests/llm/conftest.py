"""Rows that the tests of the corpus operators share."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, id string, key string, size int"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with NULLs in every column, repeated rows, empty and long texts, clashing names."""
    long_text = " ".join(f"word{i % 977} and{i % 31}" for i in range(40_000))
    rows = [(1, "one two three four five six", "en", "a", 27, "x", "y", 1), (2, None, None, None, None, None, None, None),
            (3, "", "en", "a", 0, "x", "y", 1), (4, long_text, "en", "b", len(long_text), "x", "y", 1),
            (1, "one two three four five six", "en", "a", 27, "x", "y", 1), (None, "ä \n\t ß", "de", None, 6, "x", "y", 1),
            (6, "one two three four five six", "en", "a", 27, "x", "y", 1)]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
