"""A table kept current by upserts: the newest row per key wins.

Each upsert merges the incoming rows with the current rows, keeps per key
the rows with the greatest ordering value (exact repeats once, distinct
rows tied on that value all kept), and writes the result to a new version
folder.  A version becomes current only when a one-row commit record is
written after the data; a stopped job leaves an uncommitted folder that
readers ignore.  The merge is idempotent, so reruns leave the same table;
a batch id in the commit record lets a recent batch be skipped at once.

With ``partition_cols`` (a subset of the keys, such as season and week) a
version folder holds only the partitions its batch touched: the merge reads
and rewrites those partitions and leaves the others where they are, so the
cost of an upsert follows the batch, not the whole table.  A table without
them is one partition.

Commit records lie in log folders of ``LOG_FOLDER`` versions each.  The first
record of a folder also says where every partition lies at that time, so the
current table is known from the last two folders, however long the history.
"""

from __future__ import annotations

import json
import operator
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG_DIR = "_log"
LOG_FOLDER = 64
LOG_SCHEMA = "version long, data_dir string, batch string, parts string, before string, schema string"


def keep_newest(rows: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Per key the rows with the greatest ``order_col``, exact repeats once."""
    w = Window.partitionBy(*keys)
    newest = rows.withColumn("_newest", F.max(order_col).over(w))
    return newest.where(F.col(order_col) == F.col("_newest")).drop("_newest").distinct()


def _log_folder(table_path: str, number: int) -> str:
    return f"{table_path}/{LOG_DIR}/from-{number * LOG_FOLDER:012d}"


def recent_commits(spark: SparkSession, table_path: str) -> list:
    """Records of the last two log folders, oldest first."""
    def missing(number: int) -> bool:
        try:
            spark.read.text(_log_folder(table_path, number))
            return False
        except AnalysisException:
            return True

    end = 1
    while not missing(end - 1):
        end *= 2
    count = bisect_left(range(end), True, key=missing)  # folders are numbered without gaps
    if not count:
        return []
    folders = [f"{_log_folder(table_path, k)}/*" for k in range(max(count - 2, 0), count)]
    return sorted(spark.read.schema(LOG_SCHEMA).json(folders).collect(), key=lambda r: (r["version"], r["data_dir"]))


def _owners(log: list) -> dict[tuple, list[str]]:
    """Partition values -> folders of the newest version that wrote them.

    There are several only between two commits of one version by rival writers and
    the merge that follows.
    """
    owner = {tuple(values): (-1, folders) for values, folders in json.loads(log[0]["before"] or "[]")} if log else {}
    for record in log:
        for values in map(tuple, json.loads(record["parts"])):
            version, folders = owner.get(values, (-1, []))
            rivals = folders if version == record["version"] else []
            owner[values] = record["version"], [*rivals, record["data_dir"]]
    return {values: folders for values, (_, folders) in owner.items()}


def _read_partitions(spark: SparkSession, table_path: str, owner: dict[tuple, list[str]],
                     partition_cols: Sequence[str], schema: StructType) -> DataFrame:
    """Union of the given partitions: one scan per version folder, pruned to the
    partitions that folder still holds for the current table."""
    by_folder = {}
    for values, folders in owner.items():
        for data_dir in folders:
            by_folder.setdefault(data_dir, []).append(values)

    def same(values):
        return reduce(operator.and_, [F.col(c).isNull() if v is None else F.col(c) == F.lit(v)
                                      for c, v in zip(partition_cols, values)], F.lit(True))
    frames = [spark.read.schema(schema).parquet(f"{table_path}/{data_dir}")
                   .where(reduce(operator.or_, map(same, owned))).select(*schema.names)
              for data_dir, owned in sorted(by_folder.items())]
    return reduce(DataFrame.unionByName, frames) if frames else spark.createDataFrame([], schema)


def read_current(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The current table, or None before the first commit."""
    log = recent_commits(spark, table_path)
    if not log:
        return None
    layout = json.loads(log[-1]["schema"])
    return _read_partitions(spark, table_path, _owners(log), layout["partition_cols"], StructType.fromJson(layout))


def upsert_newest(spark: SparkSession, table_path: str, incoming: DataFrame,
                  keys: Sequence[str], order_col: str, batch: str | None = None,
                  partition_cols: Sequence[str] = (),
                  return_table: bool = True) -> DataFrame | None:
    """Merge ``incoming`` into the table at ``table_path``; return the current table
    (or None with ``return_table=False``, which saves re-reading the commit log)."""
    log = recent_commits(spark, table_path)
    if batch is not None and any(r["batch"] == batch for r in log):
        return read_current(spark, table_path) if return_table else None
    version = log[-1]["version"] + 1 if log else 0
    data_dir = f"v{version:012d}-{uuid.uuid4().hex}"
    schema = StructType.fromJson(json.loads(log[-1]["schema"])) if log else incoming.schema
    incoming = incoming.select(*schema.names)
    # the partitions this batch touches: bounded by the partition count
    touched = [tuple(r) for r in incoming.select(*partition_cols).distinct().collect()] if partition_cols else [()]
    owner = _owners(log)
    current = {values: owner[values] for values in touched if values in owner}
    if current:
        incoming_and_current = incoming.unionByName(
            _read_partitions(spark, table_path, current, partition_cols, schema))
    else:
        incoming_and_current = incoming
    (keep_newest(incoming_and_current, keys, order_col).write.partitionBy(*partition_cols)
        .parquet(f"{table_path}/{data_dir}"))

    before = json.dumps([*owner.items()], default=str) if version % LOG_FOLDER == 0 else None
    layout = {**json.loads(schema.json()), "partition_cols": [*partition_cols]}
    record = spark.createDataFrame([(version, data_dir, batch, json.dumps(touched, default=str), before,
                                     json.dumps(layout))], LOG_SCHEMA)
    # a folder of its own: what a job leaves that stops while writing it is in nobody's way
    record.coalesce(1).write.json(f"{_log_folder(table_path, version // LOG_FOLDER)}/{version:012d}-{uuid.uuid4().hex}")
    if sum(r["version"] == version for r in recent_commits(spark, table_path)) > 1:
        # another writer committed the same version: merge again on top of both
        return upsert_newest(spark, table_path, incoming, keys, order_col,
                             partition_cols=partition_cols, return_table=return_table)
    return read_current(spark, table_path) if return_table else None
