"""Byte-pair encoding by a tokenization automaton.

The merge rules compile into a deterministic automaton over tokens that accepts
exactly the token sequences byte-pair encoding can produce.  It starts with one
arc for every single symbol from every state.  Each merge ``u v -> uv``, in rule
order, adds one gadget: the arc ``v`` after ``u`` goes, an arc ``uv`` comes wherever
``u`` could be read, and the state behind it starts as a copy of the one behind
``v``.  States are not copied out: the state behind a token keeps what its own
merges removed and points to the one it came from, and whether an arc exists is
looked up through that history once, then kept in a transition table.

A word is encoded from left to right by the arcs that the automaton has after the
token read last.  Exactly one sequence of tokens spells the word and is accepted; it
is the encoding.  Decoding emits the arcs' labels.

:class:`WordTokenizer` adds what a tokenizer file of this kind asks for around the
words: normalisation, splitting, special tokens.

Defined cases: NULL texts count as empty, and an empty text has no tokens; texts
of any length are read whole; repeated rows give repeated results; extra columns
are ignored.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.sources.tables import read_table

WORD_END = "</w>"
TOKENIZER_FILE = "word_bpe_49k.json"
KEPT_WORDS, KEPT_LENGTH, KEPT_ARCS = 400_000, 64, 500_000
TEXTS_AT_ONCE = 256  # texts whose ids a task holds before it passes them on
# what the tokenizer's own patterns call white space, and the words between
WHITE_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
SEPARATOR_CONTROLS = re.compile("[\x1c-\x1f]")  # white space for str.split only
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


class TokenAutomaton:
    """Automaton over the tokens of ``vocabulary`` (token to id), compiled from ``merges``."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]]) -> None:
        self.labels = {number: token for token, number in vocabulary.items()}
        self._removed: dict[tuple[int, int], int] = {}  # arc (state, token) -> merge that took it
        self._made: dict[int, tuple[int, int, int]] = {}  # token -> its two parts, its merge
        self._arcs: dict[tuple[int, int], bool] = {}
        self._tree: dict = {}  # symbols to tokens; a token's id is under the key None
        for token, number in vocabulary.items():
            if len(token.removesuffix(WORD_END)) == 1:
                self._spell(token, number)
        for order, (left, right) in enumerate(merges):
            self._add_gadget(vocabulary[left], vocabulary[right], vocabulary[left + right], order)

    def _add_gadget(self, left: int, right: int, merged: int, order: int) -> None:
        if merged in self._made:
            raise ValueError(f"two merges make the token {self.labels[merged]!r}")
        reachable = self._has_arc(left, right, 2 * order)
        self._removed[left, right] = order
        self._made[merged] = left, right, order
        if reachable:  # else no text leads to this token
            self._spell(self.labels[merged], merged)

    def _spell(self, token: str, number: int) -> None:
        node = self._tree
        for symbol in _symbols(token):
            node = node.setdefault(symbol, {})
        node[None] = number

    def _has_arc(self, state: int, token: int, time: int) -> bool:
        """Whether ``token`` can be read after ``state`` at ``time``: merge k acts at 2k."""
        while True:
            removed = self._removed.get((state, token))
            if removed is not None and 2 * removed < time:
                return False
            made, came = self._made.get(token), self._made.get(state)
            if made and (not came or made[2] >= came[2]):
                token, time = made[0], 2 * made[2] + 1  # came wherever its left part could be read
            elif came:
                state, time = came[1], 2 * came[2]  # the state was copied from its right part's
            else:
                return True

    def can_follow(self, state: int, token: int) -> bool:
        """Transition table: whether ``token`` can be read after ``state`` once all merges are in."""
        known = self._arcs.get((state, token))
        if known is None:
            if len(self._arcs) >= KEPT_ARCS:
                self._arcs.clear()
            known = self._arcs[state, token] = self._has_arc(state, token, 2 * len(self._removed) + 1)
        return known

    def _tokens_at(self, symbols: list[str], start: int) -> list[tuple[int, int]]:
        """Tokens that begin at ``start`` and where they stop, the longest last."""
        found, node = [], self._tree
        for stop in range(start, len(symbols)):
            node = node.get(symbols[stop])
            if node is None:
                break
            if None in node:
                found.append((node[None], stop + 1))
        return found

    def encode(self, word: str) -> list[int]:
        """Token ids of one word, its end mark included.

        Longest tokens are tried first.  The way to a position is unique, so one
        that leads nowhere is never tried again.
        """
        symbols = _symbols(word)
        path: list[int] = []
        places, options, dead = [0], [self._tokens_at(symbols, 0)], set()
        while places[-1] < len(symbols):
            if not options[-1]:
                dead.add(places.pop())
                options.pop()
                path.pop()
                continue
            token, stop = options[-1].pop()
            if stop not in dead and (not path or self.can_follow(path[-1], token)):
                path.append(token)
                places.append(stop)
                options.append(self._tokens_at(symbols, stop))
        return path


def _symbols(token: str) -> list[str]:
    """Characters of a token; a word end belongs to the last one."""
    if token.endswith(WORD_END) and len(token) > len(WORD_END):
        return [*token[:-len(WORD_END) - 1], token[-len(WORD_END) - 1:]]
    return list(token)


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in the vocabulary: itself if it is visible,
    else the next free one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class WordTokenizer:
    """Encode and decode as the tokenizer file (its JSON text) describes."""

    def __init__(self, description: str) -> None:
        file = json.loads(description)
        model, special = file["model"], file["added_tokens"]
        self._automaton = TokenAutomaton(model["vocab"], map(tuple, model["merges"]))
        self._special = {t["content"]: t["id"] for t in special}
        self._special_pattern = re.compile("|".join(map(re.escape, self._special)) or r"(?!)")
        self._labels = self._automaton.labels | {n: t for t, n in self._special.items()}
        self._numbers = {n: str(n) for n in self._labels}
        self._bytes = byte_characters()
        self._known: dict[str, bytes] = {}  # packed: tuples take more than twice the memory

    def _encode_part(self, part: str) -> bytes:
        """Packed ids of a part of text without white space."""
        plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
        ids = array("i", chain.from_iterable(
            self._automaton.encode("".join(map(self._bytes.get, word.encode())) + WORD_END)
            for word in WORDS.findall(plain))).tobytes()
        if len(part) <= KEPT_LENGTH:
            if len(self._known) >= KEPT_WORDS:
                self._known.clear()
            self._known[part] = ids
        return ids

    def _encode_plain(self, text: str) -> Iterator[bytes]:
        parts = WHITE_SPACE.split(text) if SEPARATOR_CONTROLS.search(text) else text.split()
        known = self._known.get
        for part in parts:
            ids = known(part)
            yield self._encode_part(part) if ids is None else ids

    def encode_array(self, text: str | None) -> np.ndarray:
        """Token ids of a text; special tokens spelled out in it count as such."""
        ids, at = [], 0
        for found in self._special_pattern.finditer(text or ""):
            ids += self._encode_plain(text[at:found.start()])
            ids.append(array("i", [self._special[found[0]]]).tobytes())
            at = found.end()
        ids += self._encode_plain((text or "")[at:])
        return np.frombuffer(b"".join(ids), np.intc)

    def encode(self, text: str | None) -> list[int]:
        """The same as a list."""
        return self.encode_array(text).tolist()

    def decode(self, ids: Iterable[int]) -> str:
        """Labels of the arcs read, with blanks between."""
        return " ".join(map(self._labels.__getitem__, ids))

    def spell(self, ids: Iterable[int]) -> str:
        """The ids as decimal numbers with blanks between."""
        return " ".join(map(self._numbers.__getitem__, ids))


@cache
def _tokenizer(description: str) -> WordTokenizer:
    """One compiled tokenizer for each Python worker."""
    return WordTokenizer(description)


def read_description(path: str | None = None) -> str:
    """Text of a tokenizer file; without a path that in the folder TOKENIZER_DIR names.

    It is read where the job is planned and travels with the job.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def encoded_parts(tokenizer: WordTokenizer, texts: pd.Series) -> Iterator[pd.Series]:
    """Token ids of the texts, ``TEXTS_AT_ONCE`` at a time: those of a whole batch take more memory than its texts."""
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        yield pd.Series([tokenizer.encode_array(x) for x in texts.iloc[at:at + TEXTS_AT_ONCE]], dtype=object)


def encode(text: Column, description: str) -> Column:
    """Column of texts to a column of token ids."""
    @F.pandas_udf("array<int>")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = _tokenizer(description)
        for batch in texts:
            yield from encoded_parts(tokenizer, batch)
    return ids(text)


def decode(ids: Column, description: str) -> Column:
    """Column of token ids to a column of decoded texts."""
    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = _tokenizer(description)
        for batch in batches:
            yield pd.Series([None if x is None else tokenizer.decode(x) for x in batch], dtype=object)
    return texts(ids)


def encode_documents(documents: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, ids, n_tokens`` of every text."""
    encoded = documents.select("doc_id", encode(F.col("text"), read_description(path)).alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


def digest_documents(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Encode every text, decode it again, and return digests of both.

    ``ids_sha256`` covers the decimal ids with one blank between, ``decoded_sha256``
    the decoded text.
    """
    description = read_description(path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(description)
        for batch in texts:
            rows = []
            for text in batch:
                ids = tokenizer.encode(text)
                rows.append((len(ids), *(hashlib.sha256(x.encode()).hexdigest()
                                         for x in (tokenizer.spell(ids), tokenizer.decode(ids)))))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every text of the ``documents`` table."""
    return digest_documents(read_table(spark, folder, "documents"))
