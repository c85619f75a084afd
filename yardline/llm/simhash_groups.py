"""Near-duplicate groups by SimHash, linked through a perfect Golay code.

A document's fingerprint has 64 bits; bit i is set if it is set in over half of
the hashes of the document's word shingles.  Two fingerprints link if at most
four bits differ, and linked fingerprints form groups.

Links are found without comparing all pairs.  The fingerprint is cut into three
segments, and every segment is decoded with the (23, 12) Golay code to the
codewords near it: the one within three bits, and where that is exactly three
bits away the five at four bits as well.  Segments that differ in up to two bits
always share one of these codewords.  Four differing bits fall into three
segments so that either

* one segment is equal and another differs in two bits at most: the equal bits
  and a shared codeword make a key, or
* two segments differ in exactly one bit: one fingerprint lists the first segment
  with each bit flipped, together with the nearest codeword and the parity of the
  second; the other has the bits as they are, that codeword among its near ones,
  and the other parity.

Equal keys bring candidates together and their bits are then compared, so the
result is exact.  Groups of thousands of near copies do not make all pairs: the
members of a key first link to its smallest member; only keys whose members are
still in different groups are compared pair by pair, across groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardline.llm.components import connected_components
from yardline.llm.text_columns import for_each
from yardline.session import pin
from yardline.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4  # the key scheme below covers up to four differing bits
HASH_SEED = 42
GENERATOR = 0b101011100011  # generator polynomial of the Golay code
SEGMENTS = ((42, 22), (21, 21), (0, 21))  # shift and width of each segment
ALIKE, ONE, OTHER = 0, 1, 2  # which members of a key are compared: ALIKE all, ONE with OTHER


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of the text's word shingles, repeats included."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], stops[:-1] + 1))
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                       zip(starts[:len(words) - k + 1].tolist(), stops[k - 1:].tolist())], np.uint64)
    counts = np.zeros((8, 8), np.int64)
    blocks = np.arange(0, len(hashes), 255)  # a byte can count to 255
    for bit in range(8):
        ones = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        counts[:, bit] = np.add.reduceat(ones, blocks).astype("<u8").view(np.uint8).reshape(-1, 8).sum(0)
    bits = counts.reshape(64) * 2 > len(hashes)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column of texts to a column of fingerprints, as signed 64-bit integers."""
    def signed(x: str | None) -> int:
        code = fingerprint(x, shingle_words)
        return code - (code >> 63 << 64)
    return for_each(signed, text, "long")


@cache
def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Parity bits of every 12-bit message, and per syndrome the message part of the
    error patterns that lead to near codewords (six columns, repeats where fewer)."""
    parity = np.arange(4096) << 11
    for bit in range(22, 10, -1):
        parity = np.where(parity >> bit & 1, parity ^ GENERATOR << bit - 11, parity)
    near: dict[int, list[int]] = {}
    for weight in range(5):
        for places in combinations(range(23), weight):
            error = sum(1 << p for p in places)
            near.setdefault(int(error & 2047 ^ parity[error >> 11]), []).append(error >> 11)
    patterns = np.array([(near[s] + near[s][:1] * 5)[:6] for s in range(2048)])
    return parity, patterns


def near_codewords(words: np.ndarray) -> np.ndarray:
    """Indices of the codewords near each 23-bit word, the nearest first (n x 6)."""
    parity, patterns = golay_tables()
    return (words >> 11)[:, None] ^ patterns[words & 2047 ^ parity[words >> 11]]


def link_keys(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of unsigned fingerprints: row number, key and side of each."""
    parts = [(codes >> np.uint64(shift)).astype(np.int64) & (1 << width) - 1
             for shift, width in SEGMENTS]
    near = [near_codewords(p << 23 - width) for p, (_, width) in zip(parts, SEGMENTS)]
    odd = [np.bitwise_count(p) & 1 for p in parts]
    keys, sides = [], []
    for kind, (i, j) in enumerate(permutations(range(3), 2)):
        keys.append(kind << 40 | (parts[i] << 12)[:, None] | near[j])
        sides += [ALIKE] * 6
    for kind, (i, j) in enumerate(combinations(range(3), 2), 6):
        flips = 1 << np.arange(SEGMENTS[i][1])
        one = kind << 40 | (parts[i][:, None] ^ flips) << 13 | near[j][:, :1] << 1 | odd[j][:, None]
        keys += [one, kind << 40 | parts[i][:, None] << 13 | near[j] << 1 | odd[j][:, None] ^ 1]
        sides += [ONE] * len(flips) + [OTHER] * 6
    keys = np.hstack(keys)
    order = np.argsort(keys, axis=1, kind="stable")
    keys, sides = np.take_along_axis(keys, order, 1), np.array(sides)[order]
    fresh = np.ones(keys.shape, bool)  # a key once for each fingerprint and side
    fresh[:, 1:] = (keys[:, 1:] != keys[:, :-1]) | (sides[:, 1:] != sides[:, :-1])
    rows = np.nonzero(fresh)[0]
    return rows, keys[fresh], sides[fresh]


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            codes = batch.column(0).slice(at, 2000).to_numpy(zero_copy_only=False)
            rows, keys, sides = link_keys(codes.view(np.uint64))
            yield pa.record_batch([pa.array(codes[rows]), pa.array(keys), pa.array(sides.astype(np.int8))],
                                  names=["code", "key", "side"])


def _near(a: str, b: str, max_bits: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits


def link_fingerprints(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``code, root`` for distinct fingerprints ``code`` that link to others: fingerprints
    with the same root reach each other over links of at most ``max_bits`` bits."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits has to be from 0 to {MAX_BITS}")
    keyed = codes.mapInArrow(_with_keys, "code long, key long, side byte")
    inside = Window.partitionBy("key")
    shared = pin(keyed.select(
        "code", "key", "side", F.min("code").over(inside).alias("first"),
        F.max("code").over(inside).alias("last"), F.min("side").over(inside).alias("low"),
        F.max("side").over(inside).alias("high"))
        .where("first <> last and (side = 0 or low <> high)").drop("low", "high", "last"))
    stars = connected_components(shared.where(_near("code", "first", max_bits)).select(
        F.col("code").alias("a"), F.col("first").alias("b")))
    stars = pin(stars.select(F.col("node").alias("code"), F.col("component").alias("root")))

    # keys whose members are in different groups so far
    grouped = pin(shared.drop("first").join(stars, "code", "left")
                        .withColumn("root", F.coalesce("root", "code")))
    open_keys = grouped.groupBy("key").agg(F.min("root").alias("r"), F.max("root").alias("s")).where("r <> s")
    rest = grouped.join(open_keys.select("key"), "key", "left_semi")
    a, b = (rest.select("key", *[F.col(c).alias(f"{c}_{n}") for c in ("code", "side", "root")])
            for n in "ab")
    across = (a.join(b, "key").where("root_a < root_b and (side_a = 0 or side_a <> side_b)")
               .where(_near("code_a", "code_b", max_bits)))
    merged = connected_components(across.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    merged = merged.select(F.col("node").alias("root"), F.col("component").alias("merged"))
    members = grouped.select("code", "root").distinct()
    return members.join(merged, "root", "left").select("code", F.coalesce("merged", "root").alias("root"))


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``id, code, component_id`` per document: its fingerprint and its group.

    The group is named by the smallest id in it, its own included.  Texts without
    words have fingerprint zero and link like any other; so do NULL texts.  Rows
    with a NULL id take part but never name a group unless all its ids are NULL.
    """
    coded = pin(documents.select(F.col(id_column).alias("id"),
                                 fingerprints(F.col(text), shingle_words).alias("code")))
    distinct = pin(coded.groupBy("code").agg(F.min("id").alias("least")))
    roots = distinct.join(link_fingerprints(distinct.select("code"), max_bits), "code", "left") \
                    .withColumn("root", F.coalesce("root", "code"))
    named = roots.groupBy("root").agg(F.min("least").alias("component_id"))
    named = roots.join(named, "root").select("code", "component_id")
    return coded.join(named, "code").select("id", "code", "component_id")


def grouped_documents(documents: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` with the fingerprint as 16 hexadecimal digits."""
    return near_duplicate_groups(documents).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return grouped_documents(read_table(spark, folder, "documents"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each near-duplicate group, that with the smallest id.

    Rows with a NULL id count as named by their text.
    """
    own = "row_id"
    while own in documents.columns:
        own += "_"
    known = documents.withColumn(own, F.coalesce("doc_id", F.xxhash64("text").bitwiseOR(F.lit(1 << 62))))
    groups = near_duplicate_groups(known, own)
    kept = groups.where("id = component_id").select(F.col("id").alias(own)).distinct()
    return known.join(kept, own, "left_semi").dropDuplicates([own]).drop(own)
