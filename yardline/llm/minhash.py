"""Document fingerprints by MinHash, and near copies found with them.

A text's set of five-word shingles is hashed with a family of universal hash
functions; the smallest value of each, cut to 16 bits, make up the fingerprint.  The
share of equal values in two fingerprints estimates the Jaccard similarity of the
sets.

Near copies are found by bands: texts that agree in all values of a band are
candidates, and the Jaccard similarity of their real shingle sets decides.  Copies of
one text are first reduced to one representative.  Each representative is then compared
with the first and the last of every band it is in, which joins most groups.  Where a
band still holds several groups, its members are compared with its most central text:
edited copies are often less like each other than like the text they come from.  What is
left is compared in blocks, by fingerprint and then by a sketch that holds the smallest
shingle hashes of a text (all of them, for texts of up to ``SKETCH`` shingles).  The few
pairs from different groups that pass are verified too, so no link is lost.

Defined cases: NULL counts as empty; a text of fewer than five words is one shingle,
and all texts without words are alike; equal texts have equal fingerprints; repeated
rows are copies; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.llm.components import connected_components
from yardline.llm.text_columns import for_each
from yardline.session import pin

SHINGLE_WORDS = 5
HASHES, BAND = 64, 5  # values in a fingerprint and in one of its bands; the last 4 are in no band
SIMILAR = 0.8
PLAUSIBLE = 0.6  # share of equal values from which a pair is verified; similar texts have 0.8 +- 0.05 or more
BLOCK = 128  # fingerprints of a band that are compared with as many others at once
SKETCH, UNUSED = 512, 0xFFFFFFFF  # shingle hashes in a sketch, and what fills a shorter one
SLACK = 4 * (SIMILAR * (1 - SIMILAR) / SKETCH) ** 0.5  # four standard deviations of a similarity told from sketches
AT_ONCE = 512  # shingles hashed together, so that the values stay in the processor's cache
CENTRES = 4  # most central texts that a band's members are compared with, one after the other
TEXTS_PER_TASK = 10_000  # fingerprints that a task reads
BROADCAST_IDS = 1_000_000  # longer lists of candidates are joined by a shuffle
FACTORS, SHIFTS = np.random.default_rng(5).integers(0, 1 << 63, (2, HASHES, 1), np.uint64) * 2 + 1
WORD_FACTORS = np.random.default_rng(6).integers(0, 1 << 63, SHINGLE_WORDS, np.uint64) * 2 + 1


def shingles(text: str | None) -> np.ndarray:
    """32-bit hashes of the text's word shingles, in order."""
    words = np.array([crc32(w) for w in (text or "").encode("utf-8", "surrogatepass").split()], np.uint64)
    count = max(len(words) - SHINGLE_WORDS + 1, min(len(words), 1))
    mixed = np.full(count, len(words) if len(words) < SHINGLE_WORDS else SHINGLE_WORDS, np.uint64)
    for k in range(min(SHINGLE_WORDS, len(words))):
        mixed += (words[k:k + count] + np.uint64(k + 1)) * WORD_FACTORS[k]
    return (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)


def fingerprint(text: str | None) -> bytes:
    """The fingerprint of a text: the smallest value of every hash function, 16 bits each."""
    values, least = shingles(text), np.full(HASHES, ~np.uint64(0))
    for at in range(0, len(values), AT_ONCE):
        hashed = values[None, at:at + AT_ONCE] * FACTORS
        hashed += SHIFTS
        np.minimum(least, hashed.min(1), out=least)
    return (least >> np.uint64(32)).astype("<u2").tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """Estimated Jaccard similarity of two fingerprinted texts."""
    return float((np.frombuffer(one, "<u2") == np.frombuffer(other, "<u2")).mean())


def jaccard(one: str | None, other: str | None) -> float:
    """Jaccard similarity of two texts' shingle sets."""
    a, b = np.unique(shingles(one)), np.unique(shingles(other))
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared) if len(a) + len(b) else 1.0


def in_bands(marked: DataFrame) -> DataFrame:
    """``marked`` (id, mark and others) once for each band of the fingerprint, without the mark."""
    width = 2 * BAND
    bands = F.transform(F.sequence(F.lit(0), F.lit(HASHES // BAND - 1)), lambda i: F.xxhash64(
        i, F.substring("mark", i * width + 1, F.lit(width))))
    return marked.withColumn("band", F.explode(bands)).drop("mark")


def candidate_pairs(marked: DataFrame) -> DataFrame:
    """``a, b``: ids in ``marked`` (id, mark) that agree in a band, each with its first and last."""
    banded = in_bands(marked.select("id", "mark"))
    ends = banded.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    met = banded.join(ends, "band").select("id", F.explode(F.array("first", "last")).alias("end"))
    return met.where("id <> end").select(F.greatest("id", "end").alias("a"), F.least("id", "end").alias("b")).distinct()


def values_of(marks: pd.Series | np.ndarray) -> np.ndarray:
    """The values of several fingerprints, a row for each."""
    return np.frombuffer(b"".join(marks), "<u2").reshape(-1, HASHES)


def plausible(pairs: DataFrame, marked: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose fingerprints in ``marked`` (id, mark) look alike."""
    @F.pandas_udf("boolean")
    def look_alike(ones: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series((values_of(ones) == values_of(others)).mean(1) >= PLAUSIBLE)

    met = pairs.join(marked.select(F.col("id").alias("a"), F.col("mark").alias("one")), "a") \
               .join(marked.select(F.col("id").alias("b"), F.col("mark").alias("other")), "b")
    return met.where(look_alike("one", "other")).select("a", "b")


def mixed_blocks(marked: DataFrame, groups: DataFrame) -> DataFrame:
    """Members ``m`` (id, component, mark) of the bands that hold several ``groups`` (node, component), in blocks.

    Bands of up to three texts are left out: there everyone has met the first and the last.
    """
    named = marked.select("id", "mark").join(groups.withColumnRenamed("node", "id"), "id", "left") \
                  .withColumn("component", F.coalesce("component", "id"))
    banded = in_bands(named)
    mixed = banded.groupBy("band").agg(F.count("*").alias("size"), F.min("component").alias("low"),
                                       F.max("component").alias("high")).where("size > 3 and low < high")
    members = (banded.join(mixed.select("band", F.ceil(F.col("size") / BLOCK).alias("blocks")), "band")
                     .withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).join(marked.select("id", "mark"), "id"))
    return pin(members.groupBy("band", "block").agg(
        F.collect_list(F.struct("id", "component", "mark")).alias("m"),
        F.min("component").alias("low"), F.max("component").alias("high")))


def pairs_with_centre(blocks: DataFrame) -> DataFrame:
    """``a, b``: members of a band from :func:`mixed_blocks`, each with the band's most central text."""
    @F.pandas_udf("likeness double, at int")
    def centre(marks: pd.Series) -> pd.DataFrame:
        found = []
        for block in marks:
            values = values_of(block)
            total = sum((values[:, k, None] == values[None, :, k]).sum(1) for k in range(HASHES)) / len(values)
            found.append((float(total.max()), int(total.argmax())))
        return pd.DataFrame(found, columns=["likeness", "at"])

    best = blocks.select("band", "m", centre("m.mark").alias("c")).select("band", "c.likeness", F.expr("m[c.at]").alias("t"))
    centres = best.groupBy("band").agg(F.max(F.struct("likeness", "t.id", "t.component")).alias("t"))
    met = blocks.select("band", "m.id", "m.component").select("band", F.inline(F.arrays_zip("id", "component"))) \
                .join(centres, "band").where("component <> t.component")
    return met.select(F.greatest("id", "t.id").alias("a"), F.least("id", "t.id").alias("b")).distinct()


def sketch(text: str | None) -> bytes:
    """The smallest shingle hashes of a text, in order, filled up to ``SKETCH`` values."""
    least = np.unique(shingles(text))[:SKETCH]
    return np.pad(least, (0, SKETCH - len(least)), constant_values=UNUSED).astype("<u4").tobytes()


def may_be_similar(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which sketches in ``others`` (a row each) can belong to texts similar to that of ``one``.

    Up to the smaller of two last values both sketches are whole, so the similarity of
    the parts up to there estimates that of the texts, or is exact where nothing was cut.
    """
    last = np.minimum(others[:, -1], one[-1])
    within = (others <= last[:, None]) & (others != UNUSED)
    shared = (within & np.isin(others, one)).sum(1)
    union = within.sum(1) + np.searchsorted(one[one != UNUSED], last, "right") - shared
    return shared >= (SIMILAR - np.where(last == UNUSED, 1e-9, SLACK)) * union


def alike(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
    """Ids of two blocks whose texts may be similar though their groups differ."""
    for batch in batches:
        found = []
        for ids, groups, marks, sketches, other_ids, other_groups, other_marks, other_sketches in zip(*batch):
            near = (values_of(marks)[:, None] == values_of(other_marks)).mean(2) >= PLAUSIBLE
            near &= np.asarray(groups)[:, None] != np.asarray(other_groups)
            ones, others = (np.frombuffer(b"".join(x), "<u4").reshape(-1, SKETCH) for x in (sketches, other_sketches))
            for i in np.flatnonzero(near.any(1)):
                near[i, near[i]] = may_be_similar(ones[i], others[near[i]])
            i, j = np.nonzero(near)
            found.append((np.asarray(ids)[i], np.asarray(other_ids)[j]))
        yield pd.DataFrame(found, columns=["a", "b"])


def texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``texts`` (id, text) of some ``ids``, one for each."""
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return texts.join(ids, "id", "left_semi").dropDuplicates(["id"])


def pairs_between_groups(blocks: DataFrame, texts: DataFrame) -> DataFrame:
    """``a, b``: ids that share a band of :func:`mixed_blocks` and may be similar, but are in different groups."""
    members = blocks.select("band", "block", F.inline("m"))
    sketches = texts_of(texts, pin(members.select("id").distinct())).select("id", for_each(sketch, "text", "binary").alias("sketch"))
    blocks = pin(members.join(sketches, "id").groupBy("band", "block").agg(
        F.collect_list(F.struct("id", "component", "mark", "sketch")).alias("m"),
        F.min("component").alias("low"), F.max("component").alias("high")))
    one, other = blocks.alias("one"), blocks.alias("other")
    met = one.join(other, F.expr("one.band = other.band and one.block <= other.block and "
                                 "least(one.low, other.low) < greatest(one.high, other.high)"))
    sides = [f"{side}.m.{field}" for side in ("one", "other") for field in ("id", "component", "mark", "sketch")]
    pairs = met.select(F.pandas_udf(alike, "a array<long>, b array<long>")(*sides).alias("p")).select("p.*").select(F.inline(F.arrays_zip("a", "b")))
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def similar_pairs(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose ``texts`` (id, text) have a Jaccard similarity of at least ``SIMILAR``."""
    read = texts_of(texts, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())

    @F.pandas_udf("double")
    def similarity(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for ones, others in batches:
            yield pd.Series([jaccard(a, b) for a, b in zip(ones, others)], dtype=float)

    met = pairs.join(read.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a") \
               .join(read.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return met.where(similarity("text_a", "text_b") >= SIMILAR).select("a", "b")


def near_copies(documents: DataFrame) -> DataFrame:
    """``id, group_id`` for documents (doc_id, text) that have copies or near copies.

    Groups are linked by a Jaccard similarity of at least ``SIMILAR`` and named by
    their smallest id.  Rows with a NULL id take no part.
    """
    known = documents.where("doc_id is not null").select(F.col("doc_id").alias("id"), "text")
    marked = pin(known.select("id", F.xxhash64("text").alias("content"), for_each(fingerprint, "text", "binary").alias("mark")))
    texts = pin(marked.groupBy("content", "mark").agg(F.min("id").alias("id"), F.count("*").alias("copies")),
                TEXTS_PER_TASK)
    links = pin(similar_pairs(known, pin(plausible(candidate_pairs(texts), texts))))
    groups = connected_components(links)
    blocks = mixed_blocks(texts, groups)
    for _ in range(CENTRES):
        more = pin(similar_pairs(known, pin(plausible(pairs_with_centre(blocks), texts))))
        if more.isEmpty():
            break
        links = links.union(more)
        groups = connected_components(links)
        blocks = mixed_blocks(texts, groups)
    rest = blocks if blocks.isEmpty() else pin(pairs_between_groups(blocks, known))
    if not rest.isEmpty():
        groups = connected_components(links.union(similar_pairs(known, rest)))
    named = texts.join(groups.withColumnRenamed("node", "id"), "id", "left").where(
        "component is not null or copies > 1")
    return marked.join(named.select("content", "mark", F.coalesce("component", "id").alias("group_id")),
                       ["content", "mark"]).select("id", "group_id")
