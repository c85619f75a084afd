"""Token counts against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest

from yardline.llm import token_counts
from yardline.llm.bpe_automaton import read_description

FILE = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def counter():
    return token_counts.TokenCounter(read_description(FILE))


@pytest.fixture(scope="module")
def library():
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(FILE)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_every_character_between_others(counter, library):
    for code in [*range(0x3000), 0x2028, 0x3000, 0xFEFF, 0x1F600, 0x10FFFF]:
        text = f"a {chr(code)} {chr(code)}b {chr(code)}{chr(code)} c"
        assert counter.tokens(text) == library(text), hex(code)


def test_random_texts(counter, library):
    rng = random.Random(1)
    parts = ["the", "The", " ", " ", "  ", "\n", "\t", "\r\n", "\xa0", "\x1c", "\x85", "'s", "'ll", "'", "12", "½", "é", "é",
             "ß", "日本", "🙂", "...", "--", "<|endoftext|>", "<|endoftext", "token", "ization", "aaaa"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 30)))
        assert counter.tokens(text) == library(text), repr(text)


def test_long_words(counter, library):
    rng = random.Random(2)
    for text in ["a" * 30_000, "".join(rng.choices("abcdeth", k=30_000)), " " * 5000, "=-" * 10_000]:
        assert counter.tokens(text) == library(text)


def test_documents(odd_documents, no_documents, library):
    rows = token_counts.count_documents(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    texts = {(r["doc_id"], r["text"] or "") for r in odd_documents.collect()}
    assert {tuple(r) for r in rows} == {(i, len(t.encode()), library(t), library(t) > 512) for i, t in texts}
    assert token_counts.count_documents(no_documents).count() == 0
