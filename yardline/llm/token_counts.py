"""Token counts of texts under a byte-level byte-pair tokenizer, without making the tokens.

A word starts as a chain of its bytes.  A heap holds the neighbours that a merge rule
joins, lowest rank first and leftmost among equals; each pair popped becomes one link of
the chain, and its new neighbours enter the heap.  A word has as many tokens as it had
bytes, less the merges made.

Texts are cut before every single blank that starts a word, where the tokenizer always
cuts too, so counts of common pieces are worked out once in a Python worker.

Defined cases: NULL counts as an empty text, which has no bytes and no tokens; texts of any
length are counted whole; a special token spelled out in a text is one token, as the
tokenizer has it by default; repeated rows give repeated results; extra columns are ignored.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable
from functools import cache
from heapq import heapify, heappop, heappush

import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.llm.bpe_automaton import byte_characters, read_description
from yardline.llm.text_columns import for_each
from yardline.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
LIMIT = 512  # tokens; longer documents are marked
KEPT, KEPT_LENGTH = 1_000_000, 64  # strings whose counts a worker remembers, and their greatest length
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WORD_STARTS, SPACED = re.compile(r" (?=\S)"), re.compile(r" (?!\S)")


class PairMerger:
    """Counts tokens of single words by the rules ``merges``, pairs of symbols in rank order.

    Symbols are numbered: bytes by their value, those that merges make from 256 on.
    """

    def __init__(self, merges: Iterable[tuple[str, str]]) -> None:
        numbers = {character: byte for byte, character in byte_characters().items()}
        self._pairs, self._made = [], []
        for left, right in merges:
            self._pairs.append((numbers[left], numbers[right]))
            self._made.append(numbers.setdefault(left + right, len(numbers)))
        self._ranks = {pair: rank for rank, pair in enumerate(self._pairs)}

    def count(self, word: str) -> int:
        """Number of tokens of one word."""
        symbols = [*word.encode("utf-8", "surrogatepass"), -1]  # the last stands for the end
        size, rank_of = len(symbols), self._ranks.get
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        # a heap entry is rank * size + place of the left symbol
        heap = [rank * size + at for at, rank in enumerate(map(rank_of, zip(symbols, symbols[1:]))) if rank is not None]
        heapify(heap)
        merged = 0
        while heap:
            rank, left = divmod(heappop(heap), size)
            right = after[left]
            if self._pairs[rank] != (symbols[left], symbols[right]):
                continue  # one of the two has been merged since
            merged += 1
            symbols[left], symbols[right] = self._made[rank], -1
            after[left] = following = after[right]
            before[following] = left
            rank = rank_of((symbols[left], symbols[following]))
            if rank is not None:
                heappush(heap, rank * size + left)
            previous = before[left]
            rank = rank_of((symbols[previous], symbols[left]))  # before the first comes the end
            if rank is not None:
                heappush(heap, rank * size + previous)
        return size - 1 - merged


class Remembered(dict):
    """Results of ``count`` for short strings, worked out when first asked for."""

    def __init__(self, count: Callable[[str], int]) -> None:
        super().__init__()
        self._count = count

    def __missing__(self, text: str) -> int:
        number = self._count(text)
        if len(text) <= KEPT_LENGTH:
            if len(self) >= KEPT:
                self.clear()
            self[text] = number
        return number


class TokenCounter:
    """Counts tokens of texts as a tokenizer file (its JSON text) describes."""

    def __init__(self, description: str) -> None:
        file = json.loads(description)
        self._special = re.compile("|".join(re.escape(t["content"]) for t in file["added_tokens"]) or "(?!)")
        self._words = Remembered(PairMerger(map(tuple, file["model"]["merges"])).count)
        self._after_blank = Remembered(lambda piece: self._count(" " + piece))

    def _count(self, text: str) -> int:
        return sum(map(self._words.__getitem__, WORDS.findall(text)))

    def tokens(self, text: str | None) -> int:
        """Number of tokens of a text."""
        parts = self._special.split(text or "")
        total = len(parts) - 1
        for part in parts:
            first, *others = WORD_STARTS.split(part) if SPACED.search(part) else part.split(" ")
            total += self._count(first) + sum(map(self._after_blank.__getitem__, others))
        return total


@cache
def _counter(description: str) -> TokenCounter:
    """One counter for each Python worker."""
    return TokenCounter(description)


def token_count(text: Column | str, description: str) -> Column:
    """Column of texts to a column of token counts under a tokenizer file (its JSON text)."""
    return for_each(lambda x: _counter(description).tokens(x), text, "long")


def count_documents(documents: DataFrame, path: str | None = None, limit: int = LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every text; ``over_limit``: more than ``limit`` tokens.

    ``path`` names the tokenizer file; without it, that in the folder TOKENIZER_DIR names.
    """
    description = read_description(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    counted = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                               token_count("text", description).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every text of the ``documents`` table."""
    return count_documents(read_table(spark, folder, "documents"))
