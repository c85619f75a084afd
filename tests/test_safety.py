"""White space, exact replicate distributions at any size, and tables that survive a stop."""

from __future__ import annotations

import json
import math
import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from yardline.functions.text import parse_month_day_year, strip
from yardline.operators import upsert
from yardline.operators.upsert import read_current, upsert_newest
from yardline.plans import injury_models, projections
from yardline.session import pin
from yardline.streaming.projection_stream import maintain_latest_projections


def test_all_white_space_is_trimmed(spark):
    rows = spark.createDataFrame([("QB\t", " 1/2/1990\r\n"), ("\n W R ", "1/2/1990")], "pos string, dob string")
    found = rows.select(strip("pos"), F.year(parse_month_day_year("dob"))).collect()
    assert [tuple(r) for r in found] == [("QB", 1990), ("W R", 1990)]


@pytest.mark.parametrize("share", [0.01, 0.3, 0.99])
def test_replicates_of_a_large_cohort(spark, share):
    size, injured = 20_000, int(20_000 * share)
    skill = spark.range(size).select(F.lit("QB").alias("pos"), (F.col("id") < injured).cast("int").alias("injured"))
    found = injury_models.build_replicate_rate_distribution(skill).orderBy("j").toPandas()
    assert len(found) == size + 1 and abs(found.probability.sum() - 1) < 1e-6
    # the same mixture on a finer grid, in NumPy
    centre, width = math.log(share / (1 - share)), 12 / math.sqrt(size * share * (1 - share))
    a = np.linspace(centre - width, centre + width, 6001)
    kept, lost = -np.logaddexp(0, -a), -np.logaddexp(0, a)
    weight = injured * kept + (size - injured) * lost - a ** 2 / 50
    weight = np.exp(weight - weight.max())
    weight /= weight.sum()
    for j in {injured, max(injured - 40, 0), min(injured + 25, size)}:
        choose = math.lgamma(size + 1) - math.lgamma(j + 1) - math.lgamma(size - j + 1)
        assert abs(found.probability[j] - (weight * np.exp(choose + j * kept + (size - j) * lost)).sum()) < 1e-6


def test_upsert_after_a_stop_during_commit(spark, tmp_path):
    table = str(tmp_path / "table")
    first = spark.createDataFrame([("a", 1, 1)], "k string, t int, v int")
    upsert_newest(spark, table, first, ["k"], "t")
    os.makedirs(f"{table}/_log/000000000002")  # commit folders without their record
    os.makedirs(f"{table}/_log/from-000000000000/000000000001-stopped")
    upsert_newest(spark, table, spark.createDataFrame([("a", 2, 5), ("b", 1, 7)], first.schema), ["k"], "t")
    assert sorted(tuple(r) for r in read_current(spark, table).collect()) == [("a", 2, 5), ("b", 1, 7)]


def test_current_table_is_known_from_the_end_of_a_long_log(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upsert, "LOG_FOLDER", 2)
    table = str(tmp_path / "table")
    for t in range(7):
        rows = spark.createDataFrame([(t % 3, "a", t), (t % 3, f"b{t}", t)], "part int, k string, t int")
        upsert_newest(spark, table, rows, ["part", "k"], "t", partition_cols=["part"])
    assert len(upsert.recent_commits(spark, table)) <= 4
    found = sorted(tuple(r) for r in read_current(spark, table).collect())
    assert found == sorted([(0, "a", 6), (1, "a", 4), (2, "a", 5), *((t % 3, f"b{t}", t) for t in range(7))])


def test_rival_commits_of_one_version_lose_nothing():
    def commit(version, folder, *parts):
        return {"version": version, "data_dir": folder, "parts": json.dumps(parts), "before": None}
    log = [commit(0, "a", [1], [2]), commit(1, "b", [1]), commit(1, "c", [1], [3])]
    assert upsert._owners(log) == {(1,): ["b", "c"], (2,): ["a"], (3,): ["c"]}
    assert upsert._owners([*log, commit(2, "d", [1])])[1,] == ["d"]


def test_second_source_with_a_new_checkpoint_keeps_its_lines(spark, small, tmp_path):
    lines = spark.read.parquet(f"{small}/projection.parquet")
    for name, part in (("one", lines.where("season = 2017")), ("two", lines.where("season <> 2017"))):
        part.write.parquet(str(tmp_path / name))
        table = maintain_latest_projections(spark, str(tmp_path / name), str(tmp_path / "table"),
                                            str(tmp_path / f"checkpoint_{name}"), files_per_batch=100)
    keys = projections.PROJECTION_KEYS
    assert table.select(*keys).distinct().count() == lines.select(*keys).distinct().count()


def test_pinned_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return {f for f in disk.getAllFiles().mkString("\n").split("\n") if os.path.basename(f).startswith("shuffle_")}

    before = shuffled()
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    pinned = pin(counts)
    until = time.monotonic() + 10  # files are removed in the background
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - before
    assert sorted(map(tuple, pinned.collect())) == sorted(map(tuple, counts.collect())) == [(k, 100) for k in range(10)]
    counts.count()
    assert shuffled() - before  # other queries keep theirs
