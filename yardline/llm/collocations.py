"""Phrases whose words keep together, ranked within each language.

Frequent phrases are found level by level, as in the Apriori algorithm: a phrase can only
be frequent if the phrases inside it are.

1. Words are counted.
2. For each length from two words on, the phrases seen whose parts may be frequent are
   listed with Spark as numbers (a hash of each word, salted with the language), and those
   seen often enough become candidates.  Which parts may be frequent is told by a filter of
   fixed size; it never misses one.
3. The candidates are dealt out by their first two words and laid out as double-array tries,
   one for each task and of about ``TRIE_PHRASES`` phrases at most.  Places in the texts at
   which a candidate may begin go to the trie that would hold it and start in its root.  All
   places take their next step together, and the states in which phrases end are counted.
   No machine holds all candidates, and the texts are read once however many there are.

The score of a phrase is its count squared over the product of the counts of its two
parts, at the cut where that is lowest, in millionths and rounded down.  A phrase that
mostly occurs inside one longer candidate is left out.

Defined cases: a NULL text is empty, a NULL language is ``und``; repeated rows count again;
texts are read whole; equal scores are ordered by count, then by the phrase's bytes; extra
columns are ignored; without documents there are no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardline.session import pin
from yardline.sources.tables import read_table

MIN_COUNT = 10  # occurrences of a candidate
MAX_WORDS = 3  # the scores below know the cuts of phrases of up to three words
TOP = 2000  # phrases returned for each language
ABSORBED = 50  # a phrase with this per cent of its occurrences in a longer candidate is left out
UNKNOWN_LANGUAGE = "und"

TRIE_PHRASES = 1 << 18  # phrases in a trie; more candidates make more tries
SHARED_BASE = 8  # about as many words share a base of the trie
FILTER_BITS = 26  # the filter of frequent parts has 2 ** 26 bits, 8 MB
PACKED = 11  # it is put together from packets of 2 ** 11 numbers of 32 bits
CHUNK = 1 << 22  # bytes of text that are split into words at once
HELD = 1 << 21  # phrases that a task adds up before it passes them on
KEPT_WORDS = 1_000_000  # words whose hashes a task remembers

STOP = b"\xff"  # stands between pieces of text; no UTF-8 text contains it
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + STOP * 10)
FACTORS = np.random.default_rng(12).integers(0, 1 << 63, MAX_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
CODES = [f"w{i}" for i in range(MAX_WORDS)]  # columns with the words' hashes, 0 beyond the last word


class WordHashes(dict):
    """64-bit hash of each word of one language; 0 stands for the end of a piece."""

    def __init__(self, language: str) -> None:
        super().__init__({STOP: 0})
        self._seed = crc32(language.encode())

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
            self[STOP] = 0
        code = self[word] = xxhash.xxh64_intdigest(word, self._seed) or 1
        return code


def _word_lists(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[bytes]]]:
    """Words of the texts in order, some megabytes of one language at a time, ``STOP`` between pieces."""
    def words(texts: list[bytes]) -> list[bytes]:
        return STOP.join(texts).translate(LOWER).replace(STOP, b" " + STOP + b" ").split()

    for batch in batches:
        for language, texts in batch.groupby("lang")["text"]:
            held, size = [], 0
            for text in texts:
                held.append(text.encode())
                size += len(held[-1])
                if size >= CHUNK:
                    yield language, words(held)
                    held, size = [], 0
            yield language, words(held)


def _code_arrays(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """The same with an array of the words' hashes, closed by as many ends as a phrase has words."""
    hashes: dict[str, WordHashes] = {}
    for language, words in _word_lists(batches):
        known = hashes.setdefault(language, WordHashes(language))
        codes = np.zeros(len(words) + MAX_WORDS, np.uint64)
        codes[:len(words)] = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        yield language, words, codes


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
                            F.coalesce("text", F.lit("")).alias("text"))


def word_counts(documents: DataFrame) -> DataFrame:
    """``lang, word, code, n``: occurrences of every word and its hash."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for language, words, codes in _code_arrays(batches):
            found, first, counts = (x[1:] for x in np.unique(codes, return_index=True, return_counts=True))  # 0 comes first
            if len(found):
                yield pd.DataFrame({"lang": language, "word": [words[i].decode() for i in first],
                                    "code": found.view(np.int64), "n": counts})

    counted = _texts(documents).mapInPandas(count, "lang string, word string, code long, n long")
    return counted.groupBy("lang", "word", "code").agg(F.sum("n").alias("n"))


def phrase_hash(phrases: np.ndarray) -> np.ndarray:
    """One hash for each row of word hashes."""
    mixed = (phrases * FACTORS[:phrases.shape[1]]).sum(1, dtype=np.uint64)
    return (mixed ^ mixed >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)


def part_filter(frequent: DataFrame, length: int) -> np.ndarray:
    """Bits set for the hashes of all ``frequent`` phrases of ``length`` words, packed into bytes."""
    @F.pandas_udf("long")
    def place(*codes: pd.Series) -> pd.Series:
        phrases = np.stack([c.to_numpy().view(np.uint64) for c in codes], 1)
        return pd.Series((phrase_hash(phrases) >> np.uint64(64 - FILTER_BITS)).astype(np.int64))

    def packet(key: tuple, numbers: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(1 << PACKED, "<u4")
        bits[numbers["block"].to_numpy(np.int64) & (1 << PACKED) - 1] = numbers["bits"].to_numpy(np.int64)
        return pd.DataFrame({"packet": key, "bits": [bits.tobytes()]})

    places = frequent.select(place(*CODES[:length]).alias("p"))
    blocks = places.groupBy(F.shiftright("p", 5).alias("block")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(p & 31 as int))")).alias("bits"))
    bits = np.zeros((1 << FILTER_BITS - 5 - PACKED, 4 << PACKED), np.uint8)
    for row in blocks.groupBy(F.shiftright("block", PACKED).alias("packet")).applyInPandas(packet, "packet long, bits binary").collect():
        bits[row["packet"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def may_be_in(parts: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    """Which ``phrases`` (rows of word hashes) the filter ``parts`` lets through."""
    place = phrase_hash(phrases) >> np.uint64(64 - FILTER_BITS)
    return parts[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0


def seen_phrases(documents: DataFrame, length: int, chosen: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``w0, w1, ..., n``: what ``chosen`` makes of the rows of ``length`` word hashes at all places, partly added up."""
    def added(held: list[np.ndarray]) -> pd.DataFrame:
        phrases = np.concatenate([np.empty((0, length), np.uint64), *held])
        _, first, counts = np.unique(phrase_hash(phrases), return_index=True, return_counts=True)
        return pd.DataFrame(phrases[first].view(np.int64), columns=CODES[:length]).assign(n=counts)

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for _, _, codes in _code_arrays(batches):
            held.append(chosen(np.lib.stride_tricks.sliding_window_view(codes, length)))
            size += len(held[-1])
            if size >= HELD:
                yield added(held)
                held, size = [], 0
        yield added(held)

    return _texts(documents).mapInPandas(listed, ", ".join(f"{c} long" for c in [*CODES[:length], "n"]))


def candidates(documents: DataFrame, length: int, parts: np.ndarray, min_count: int = MIN_COUNT) -> DataFrame:
    """``w0, w1, ...``: phrases of ``length`` words seen at least ``min_count`` times, listed among
    those whose first and last ``length - 1`` words are in the filter ``parts``."""
    shared = documents.sparkSession.sparkContext.broadcast(parts)

    def may_be_frequent(phrases: np.ndarray) -> np.ndarray:
        phrases = phrases[(phrases > 0).all(1)]
        phrases = phrases[may_be_in(shared.value, phrases[:, 1:])]
        return phrases[may_be_in(shared.value, phrases[:, :-1])]

    seen = seen_phrases(documents, length, may_be_frequent)
    return seen.groupBy(*CODES[:length]).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).drop("n")


class PhraseTrie:
    """Double-array trie of phrases, given as rows of word hashes with zeros beyond the last word.

    A state is a place in the arrays.  From state ``s`` the word numbered ``w`` leads to
    place ``base + w``, if ``check`` names that base there.  A state that many words may follow has
    several bases in a row, and the last bits of ``w`` choose one: so few words share a base
    that free places for them are soon found.
    """

    def __init__(self, phrases: np.ndarray) -> None:
        self.phrases = phrases = phrases[np.lexsort(phrases.T[::-1])]
        self.words = np.unique(phrases[phrases > 0])
        symbols = np.where(phrases > 0, np.searchsorted(self.words, phrases), -1)
        parents, words, leaves = [], [], np.zeros(len(phrases), np.int64)  # by node; node 0 is the root
        count = 1
        for level in range(phrases.shape[1]):
            there = np.nonzero(symbols[:, level] >= 0)[0]
            pairs = np.stack([leaves[there], symbols[there, level]], 1)
            fresh = np.concatenate([[True], (pairs[1:] != pairs[:-1]).any(1)])[:len(pairs)]
            leaves[there] = count + np.cumsum(fresh) - 1
            parents.append(pairs[fresh, 0])
            words.append(pairs[fresh, 1])
            count += int(fresh.sum())
        self._place(np.concatenate(parents), np.concatenate(words), leaves)

    def _place(self, parents: np.ndarray, words: np.ndarray, leaves: np.ndarray) -> None:
        """Give every node a place.

        Bases with many children choose first.  All bases of a round try a spot at random;
        those whose children would meet taken places try again.  Only children go to what is left.
        """
        children = np.bincount(parents, minlength=len(parents) + 1)
        masks = (1 << np.frexp(np.maximum(children - 1, 0) // SHARED_BASE)[1].astype(np.int64)) - 1
        rows = np.cumsum(masks + 1) - masks - 1
        owners = rows[parents] + (words & masks[parents])
        order = np.argsort(owners, kind="stable")
        inner, starts, counts = np.unique(owners[order], return_index=True, return_counts=True)
        room = len(parents) + 3 * int(counts[counts > 1].sum()) + 64
        size = room + len(self.words) + 1
        taken = np.zeros(size, bool)
        taken[0] = True
        bases, places = np.zeros(int((masks + 1).sum()), np.int64), np.zeros(len(parents) + 1, np.int64)
        rng = np.random.default_rng(1)
        magnitude = np.frexp(counts)[1]
        for many in np.unique(magnitude[counts > 1])[::-1]:
            rest = np.nonzero((magnitude == many) & (counts > 1))[0]
            while len(rest):
                owner = np.repeat(np.arange(len(rest)), counts[rest])
                within = np.arange(len(owner)) - np.repeat(np.cumsum(counts[rest]) - counts[rest], counts[rest])
                children = order[starts[rest][owner] + within]
                base = rng.integers(1, room, len(rest))
                spots = base[owner] + words[children]
                first = np.zeros(len(spots), bool)
                first[np.unique(spots, return_index=True)[1]] = True
                settled = np.bincount(owner[taken[spots] | ~first], minlength=len(rest)) == 0
                bases[inner[rest[settled]]] = base[settled]
                places[children[settled[owner]] + 1] = spots[settled[owner]]
                taken[spots[settled[owner]]] = True
                rest = rest[~settled]
        single = counts == 1
        children = order[starts[single]]
        spots = np.nonzero(~taken)[0][:len(children)]
        bases[inner[single]], places[children + 1] = spots - words[children], spots
        self.bases, self.check = bases.astype(np.int32), np.full(size, -1, np.int32)
        self.row, self.mask = np.zeros(size, np.int32), np.zeros(size, np.int32)
        self.row[places], self.mask[places] = rows, masks
        self.check[places[1:]] = owners
        self.ends = places[leaves]  # the state in which each phrase ends

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The next state of each, -1 where the trie has no such phrase."""
        owners = self.row[states] + (words & self.mask[states])
        spots = self.bases[owners] + words
        found = (states >= 0) & (words >= 0) & (spots > 0) & (spots < len(self.check))
        spots[~found] = 0
        return np.where(found & (self.check[spots] == owners), spots, -1)

    def passes(self, places: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each state is reached from ``places``, rows of word hashes that occur ``counts`` times."""
        symbols = np.searchsorted(self.words, places)
        symbols[symbols == len(self.words)] = 0
        symbols = np.where(self.words[symbols] == places, symbols, -1).astype(np.int32)
        states, total = np.zeros(len(places), np.int32), np.zeros(len(self.check), np.int64)
        for level in range(self.phrases.shape[1]):
            states = self.step(states, symbols[:, level])
            symbols, counts, states = symbols[states >= 0], counts[states >= 0], states[states >= 0]
            np.add.at(total, states, counts)
        return total

    def visits(self, codes: np.ndarray) -> np.ndarray:
        """How often each state is reached from all places of a row of word hashes."""
        places = np.lib.stride_tricks.sliding_window_view(codes, self.phrases.shape[1])[:-1]
        return self.passes(places, np.ones(len(places), np.int64))


def count_in_trie(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``w0, w1, w2, a``: occurrences of phrases, which come first and with n = 0, at the places that follow."""
    phrases, trie, total = [], None, 0
    for batch in batches:
        rows, counts = batch[CODES].to_numpy(np.int64).view(np.uint64), batch["n"].to_numpy(np.int64)
        phrases.append(rows[counts == 0])
        if counts.any() and any(map(len, phrases)):
            trie = trie or PhraseTrie(np.concatenate(phrases))
            total += trie.passes(rows[counts > 0], counts[counts > 0])
    if trie:
        found = total[trie.ends]
        yield pd.DataFrame(trie.phrases[found > 0].view(np.int64), columns=CODES).assign(a=found[found > 0])


def count_phrases(documents: DataFrame, phrases: DataFrame) -> DataFrame:
    """``w0, w1, w2, a``: occurrences of each of the stored ``phrases`` (w0, w1, w2).

    The first two words of a longer phrase have to be among the phrases too.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(part_filter(phrases, MAX_WORDS))

    def may_begin(places: np.ndarray) -> np.ndarray:
        places = places[may_be_in(shared.value, places[:, :2])]
        places[~may_be_in(shared.value, places), 2:] = 0  # only the first two words can be a phrase
        return places

    tries = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-phrases.count() // TRIE_PHRASES))
    met = phrases.select(*CODES, F.lit(0).cast("long").alias("n")).union(seen_phrases(documents, MAX_WORDS, may_begin))
    return met.repartition(tries, *CODES[:2]).sortWithinPartitions("n").mapInPandas(
        count_in_trie, ", ".join(f"{c} long" for c in [*CODES, "a"]))


def cut_score(a: Column, left: Column, right: Column) -> Column:
    """Millionths of a * a / (left * right), rounded down; the products may pass 64 bits."""
    a, left, right = (x.cast("decimal(20,0)") for x in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * a * a, left * right)


def score_phrases(counted: DataFrame, words: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of counted phrases that no longer candidate absorbs."""
    pairs = counted.where("w2 = 0").select("w0", "w1", "a")
    longer = counted.where("w2 <> 0")
    inside = longer.select("w0", "w1", "a").union(longer.select("w1", "w2", "a")).groupBy("w0", "w1").agg(F.max("a").alias("within"))
    kept = (counted.join(inside.withColumn("w2", F.lit(0).cast("long")), CODES, "left")
                   .where(F.col("within").isNull() | (100 * F.col("within") < ABSORBED * F.col("a"))).drop("within"))
    for i, code in enumerate(CODES):
        known = words.select(F.col("code").alias(code), F.col("word").alias(f"word{i}"), F.col("n").alias(f"n{i}"),
                             *(["lang"] if i == 0 else []))
        kept = kept.join(known, code, "left")
    kept = (kept.join(pairs.withColumnRenamed("a", "start"), ["w0", "w1"], "left")
                .join(pairs.select(F.col("w0").alias("w1"), F.col("w1").alias("w2"), F.col("a").alias("end")), ["w1", "w2"], "left"))

    def cut(after: int, left: str, right: str) -> Column:
        return F.struct(cut_score(F.col("a"), F.col(left), F.col(right)).alias("score"), F.lit(after).alias("after"),
                        F.col(left).alias("l"), F.col(right).alias("r"))
    lowest = F.when(F.col("w2") == 0, cut(1, "n0", "n1")).otherwise(F.least(cut(1, "n0", "end"), cut(2, "start", "n2")))
    return kept.withColumn("cut", lowest).select(
        "lang", F.concat_ws(" ", "word0", "word1", "word2").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the first ``top`` phrases of each language.

    ``a`` is the count of the phrase, ``l`` and ``r`` those of its parts, ``n`` that of all words.
    """
    words = pin(word_counts(documents))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    words = words.where(F.col("n") >= min_count)
    frequent, levels = words.select(F.col("code").alias("w0")), []
    for length in range(2, MAX_WORDS + 1):
        frequent = pin(candidates(documents, length, part_filter(frequent, length - 1), min_count))
        levels.append(frequent.select(*[F.col(c) if c in frequent.columns else F.lit(0).cast("long").alias(c) for c in CODES]))
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.union(level)
    scored = score_phrases(pin(count_phrases(documents, phrases)), words)

    order = [F.desc("score"), F.desc("a"), "phrase"]
    shard = F.pmod(F.xxhash64("phrase"), F.lit(64))  # the first of each shard, then the first of those
    first = (scored.withColumn("shard", shard).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "shard").orderBy(*order)))
                   .where(F.col("rank") <= top)
                   .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top))
    return first.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of the ``documents`` table in each language."""
    return collocations(read_table(spark, folder, "documents"))
