"""The newest-row table: batch upserts, replays, reruns and the stream."""

from __future__ import annotations

import datetime as dt

from yardline.operators.upsert import read_current, upsert_newest
from yardline.streaming.projection_stream import maintain_latest_projections

SCHEMA = "data_src string, player string, season int, week int, scraped_at timestamp, pass_yds double"
KEYS = ("data_src", "player", "season", "week")
T = [dt.datetime(2018, 8, d) for d in (1, 2, 3)]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def rows_of(df):
    return sorted((r["player"], r["scraped_at"], r["pass_yds"]) for r in df.collect())


def test_upserts_keep_the_newest_line(spark, tmp_path):
    table = str(tmp_path / "table")
    upsert_newest(spark, table, frame(spark, [("S", "P-1", 2018, 0, T[1], 2.0)]), KEYS,
                  "scraped_at", batch="0")
    # an older line changes nothing; a newer one replaces; a new key is added
    upsert_newest(spark, table, frame(spark, [("S", "P-1", 2018, 0, T[0], 1.0),
                                              ("S", "P-2", 2018, 0, T[0], 5.0)]), KEYS,
                  "scraped_at", batch="1")
    after = upsert_newest(spark, table, frame(spark, [("S", "P-1", 2018, 0, T[2], 3.0)]), KEYS,
                          "scraped_at", batch="2")
    assert rows_of(after) == [("P-1", T[2], 3.0), ("P-2", T[0], 5.0)]
    # a replayed batch is recognised and skipped
    replay = upsert_newest(spark, table, frame(spark, [("S", "P-9", 2018, 0, T[2], 9.0)]), KEYS,
                           "scraped_at", batch="2")
    assert rows_of(replay) == rows_of(after)
    # merging the same lines again leaves the same table
    again = upsert_newest(spark, table, frame(spark, [("S", "P-1", 2018, 0, T[2], 3.0)]), KEYS,
                          "scraped_at", batch="3")
    assert rows_of(again) == rows_of(after)
    assert rows_of(read_current(spark, table)) == rows_of(after)


def test_stream_result_ignores_arrival_order(spark, tmp_path):
    lines = [("S", "P-1", 2018, 0, T[2], 3.0), ("S", "P-1", 2018, 0, T[0], 1.0),
             ("S", "P-2", 2018, 0, T[1], 4.0), ("S", "P-2", 2018, 0, T[1], 4.0),
             ("R", "P-1", 2018, 0, T[0], 7.0)]
    results = []
    for order in (lines, list(reversed(lines))):
        run = tmp_path / f"run{len(results)}"
        landing = str(run / "landing")
        for line in order:
            frame(spark, [line]).coalesce(1).write.mode("append").parquet(landing)
        out = maintain_latest_projections(spark, landing, str(run / "table"), str(run / "ckpt"))
        results.append(rows_of(out))
    assert results[0] == results[1]
    assert results[0] == sorted([("P-1", T[2], 3.0), ("P-2", T[1], 4.0), ("P-1", T[0], 7.0)])


def test_stream_resumes_without_doubling(spark, tmp_path):
    landing, table, ckpt = (str(tmp_path / n) for n in ("landing", "table", "ckpt"))
    frame(spark, [("S", "P-1", 2018, 0, T[0], 1.0)]).write.mode("append").parquet(landing)
    maintain_latest_projections(spark, landing, table, ckpt)
    frame(spark, [("S", "P-1", 2018, 0, T[1], 2.0)]).write.mode("append").parquet(landing)
    out = maintain_latest_projections(spark, landing, table, ckpt)
    assert rows_of(out) == [("P-1", T[1], 2.0)]


def test_partitioned_upserts_rewrite_only_touched_partitions(spark, tmp_path):
    table = str(tmp_path / "parts")
    parts = ("season", "week")
    upsert_newest(spark, table, frame(spark, [("S", "P-1", 2018, 0, T[0], 1.0),
                                              ("S", "P-1", 2018, 1, T[0], 5.0)]),
                  KEYS, "scraped_at", batch="0", partition_cols=parts)
    after = upsert_newest(spark, table, frame(spark, [("S", "P-1", 2018, 0, T[1], 2.0),
                                                      ("S", "P-2", 2017, 3, T[0], 7.0)]),
                          KEYS, "scraped_at", batch="1", partition_cols=parts)
    got = sorted((r["player"], r["season"], r["week"], r["pass_yds"]) for r in after.collect())
    assert got == [("P-1", 2018, 0, 2.0), ("P-1", 2018, 1, 5.0), ("P-2", 2017, 3, 7.0)]
    assert dict(after.dtypes)["season"] == "int" and dict(after.dtypes)["scraped_at"] == "timestamp"
    # week 1 was not touched by the second batch: its rows stay in the first version folder
    folders = sorted(p.name for p in (tmp_path / "parts").iterdir() if p.name.startswith("v"))
    assert not (tmp_path / "parts" / folders[1] / "season=2018" / "week=1").exists()
    replay = upsert_newest(spark, table, frame(spark, [("S", "P-9", 2018, 0, T[2], 9.0)]),
                           KEYS, "scraped_at", batch="1", partition_cols=parts)
    assert sorted(tuple(r) for r in replay.collect()) == sorted(tuple(r) for r in after.collect())
