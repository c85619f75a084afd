"""Prepare a text corpus for training: filter, deduplicate, redact, mix, tokenize.

``STAGES`` lists the steps in order.  Each takes the session, the documents that the
step before kept and the folder with the other tables, and returns the documents
with its decisions applied; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardline.llm import bpe_automaton, quality_cnn, secret_scan, simhash_groups, source_mix
from yardline.session import fresh_path
from yardline.sources.tables import read_table


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier, trained on ``labels``, does not reject."""
    network = quality_cnn.learn_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return quality_cnn.keep_good(docs, network)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash_groups.keep_one_of_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secret_scan.redact(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as the weights of their sources ask for."""
    return source_mix.take_mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text."""
    return bpe_automaton.encode_documents(docs)


STAGES = [
    ("drop junk", drop_junk),
    ("drop near copies", drop_near_copies),
    ("redact secrets", redact_secrets),
    ("mix sources", mix_to_targets),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each result written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
