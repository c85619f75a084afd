"""Mix sources to target weights by Sainte-Lague apportionment.

The words that the mix may hold are dealt out in blocks of equal size.  Every
source has a weight; its target is its share of all words, but at most
``max_repeats`` times its own size, and what it cannot take goes to the others by
weight.  Blocks go to sources, and within a source to its shards, by the highest
quotients target / 1, target / 3, target / 5, ..., so every shard gets a whole
number of blocks.

A shard lays out its documents in a seeded random order and reads its blocks from
the start, beginning anew where the documents end.  So a document is taken whole,
whole several times, or not at all; only the one at the end of the last block is cut.

The work is column expressions, aggregations, joins and windows.  No window holds
more than one shard of documents; only tables of sources and shards are ranked whole.

Defined cases: a NULL or empty text has size 0 and none of it is taken; a NULL
source is a source of its own, the last in order; repeated rows are documents of
their own; extra columns are ignored or, in :func:`take_mix`, kept; a run over the
same rows gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardline.session import pin
from yardline.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 32
SHARD_WORDS = 1_000_000
SEED = 20
BROADCAST_SOURCES = 10_000  # a longer list of sources is joined by a shuffle


def count_words(text: Column) -> Column:
    """Number of words in a text, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def target_sizes(sources: DataFrame, weights: Sequence[int] = WEIGHTS,
                 max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size).

    Sources take the ``weights`` in turn, by name, NULL last.  Sources that reach
    their limit soonest come first below: with those before a source at their
    limits, ``level`` is what one unit of weight gets from the rest.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    limited = sources.select(
        "*", F.get(F.array(*map(F.lit, weights)), turn).cast("double").alias("weight"),
        (F.col("source_size") * max_repeats).cast("double").alias("most"))
    soonest = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - (
        F.sum("most").over(soonest.rowsBetween(Window.unboundedPreceding, 0)) - F.col("most"))
    ahead = F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    levelled = limited.withColumn("level", left / ahead)
    level = F.max(F.when(F.col("weight") * F.col("level") < F.col("most"), F.col("level"))).over(everything)
    return levelled.withColumn("target", F.least("most", F.coalesce(F.col("weight") * level, "most"))) \
                   .drop("weight", "most", "level")


def apportion(parties: DataFrame, within: Sequence[str], party: str, claim: str, seats: str) -> DataFrame:
    """Add ``won``: how many of the ``seats`` of its group each party gets by its ``claim``.

    The seats go to the highest quotients claim / (2k + 1).  A party's seats differ
    from its exact share by less than half the number of parties times that share,
    and one; only quotients in that range need to be ranked.
    """
    group = Window.partitionBy(*within)
    share = F.coalesce(F.try_divide(F.col(claim), F.sum(claim).over(group)), F.lit(0.0))
    near = parties.withColumn("_share", share).withColumn(
        "_slack", F.count(F.lit(1)).over(group) * F.col("_share") / 2 + 1)
    fair = F.col(seats) * F.col("_share")
    ranged = near.withColumn("_sure", F.greatest(F.floor(fair - F.col("_slack")), F.lit(0))) \
                 .withColumn("_open", F.col(seats) - F.sum("_sure").over(group)) \
                 .withColumn("_k", F.explode(F.sequence("_sure", F.ceil(fair + F.col("_slack")))))
    highest = group.orderBy(F.desc(F.col(claim) / (2 * F.col("_k") + 1)), F.asc_nulls_last(party), "_k")
    ranked = ranged.withColumn("_won", (F.row_number().over(highest) <= F.col("_open")).cast("long"))
    return ranked.groupBy(*parties.columns).agg((F.first("_sure") + F.sum("_won")).alias("won"))


def mix_sources(documents: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS,
                seed: int = SEED) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken`` for documents (doc_id, source, text).

    ``taken`` counts the words of the document that the mix takes, repeats included.
    """
    sized = pin(documents.select("doc_id", "source", count_words(F.col("text")).alias("size")))
    sources = target_sizes(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                           weights, max_repeats)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    quotas = pin(apportion(sources.withColumn("blocks", blocks), [], "source", "target", "blocks")
                 .withColumn("shards", F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1)))
                 .select(F.col("source").alias("name"), "source_size", "target", "shards", "won"))

    few = quotas.count() <= BROADCAST_SOURCES
    place = F.xxhash64("doc_id", F.lit(seed))
    dealt = sized.join(F.broadcast(quotas) if few else quotas, F.col("source").eqNullSafe(F.col("name"))) \
                 .withColumn("shard", F.pmod(place, "shards"))
    shards = dealt.groupBy("name", "shard", F.col("won").alias("quota")).agg(F.sum("size").alias("shard_size"))
    shards = apportion(shards, ["name"], "shard", "shard_size", "quota").select(
        F.col("name").alias("of"), F.col("shard").alias("part"), "shard_size",
        F.least(F.col("won") * block_words, F.col("shard_size") * max_repeats).alias("words"))

    seeded = Window.partitionBy("name", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    laid = dealt.withColumn("start", F.sum("size").over(
        seeded.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    met = laid.join(shards, F.col("name").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("part")))
    rounds = F.when(F.col("shard_size") > 0, F.expr("words div nullif(shard_size, 0)")).otherwise(0)
    rest = F.col("words") - rounds * F.col("shard_size")
    taken = rounds * F.col("size") + F.least(F.greatest(rest - F.col("start"), F.lit(0)), "size")
    return met.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def take_mix(documents: DataFrame, **settings) -> DataFrame:
    """The mix itself: rows of ``documents``, each as often as it is taken.

    A document that is taken in part ends after the last word taken.  Its
    ``n_chars``, if there is such a column, is counted anew.
    """
    keys = ["doc_id", "source", "size"]
    names = {c: f"mix_{k}" for k, c in enumerate([*keys, "taken", "copy"])}
    while set(names.values()) & set(documents.columns):
        names = {c: n + "_" for c, n in names.items()}
    size, taken, copy = (names[c] for c in ("size", "taken", "copy"))
    mix = mix_sources(documents, **settings).where("taken > 0").groupBy(*keys).agg(F.max("taken").alias("taken"))
    mix = mix.select(*[F.col(c).alias(n) for c, n in names.items() if c != "copy"])
    same = (F.col("doc_id").eqNullSafe(F.col(names["doc_id"])) & F.col("source").eqNullSafe(F.col(names["source"]))
            & (count_words(F.col("text")) == F.col(size)))
    words = F.least(F.col(taken) - F.col(copy) * F.col(size), size)
    spaced = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))  # words and the space before
    cut = F.array_join(F.slice(spaced, F.lit(1), words.cast("int")), "")
    mixed = (documents.join(mix, same)
             .withColumn(copy, F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"({taken} - 1) div {size}"))))
             .withColumn("text", F.when(words < F.col(size), cut).otherwise(F.col("text"))))
    if "n_chars" in documents.columns:
        mixed = mixed.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))
    return mixed.select(*documents.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all ``documents``: what each source aims at and each document gives."""
    return mix_sources(read_table(spark, folder, "documents")).drop("source")
