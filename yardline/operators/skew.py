"""Joins of row-level facts with a keyed table when a few keys carry many rows.

A shuffle join sends every row of one key to one task; a placeholder id
that carries a large share of the facts would make that task the whole
stage.  :func:`hot_keys` finds the keys that hold more than a given share
of the rows with one partial (map-side) aggregation over the key column
alone; there are at most 1 / share of them by construction.
:func:`salted_join` spreads the rows of those keys over ``salts`` join keys:
each hot fact row gets a salt from a hash of its own values (so a retried
task puts every row in the same place), and only the hot keys' rows of the
keyed table are repeated once per salt.  All other rows join as usual, in
the same single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.01
SALTS = 32


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Non-NULL values of ``key`` held by more than ``share`` of the rows of ``df``."""
    limit = int(1.0 / share)
    # the grand total comes first, then the largest keys; one of them may be NULL
    counts = (df.rollup(key).agg(F.grouping(key).alias("_all"), F.count(F.lit(1)).alias("_rows"))
                .orderBy(F.desc("_all"), F.desc("_rows")).limit(limit + 2).collect())
    return [r[key] for r in counts[1:] if r[key] is not None and r["_rows"] > share * counts[0]["_rows"]]


def salted_join(facts: DataFrame, keyed: DataFrame, key: str, how: str, hot: list,
                salts: int = SALTS) -> DataFrame:
    """``facts.join(keyed, key, how)`` with the rows of the ``hot`` keys spread over tasks.

    ``how`` is inner, left, left_semi or left_anti.  The keyed side grows by
    (salts - 1) rows per hot key row, a bound fixed by the number of hot keys.
    """
    if not hot:
        return facts.join(keyed, key, how)
    is_hot = F.col(key).isin(hot)
    row_hash = F.xxhash64(*[F.col(c) for c in facts.columns])
    salted = facts.withColumn(
        "_salt", F.when(is_hot, F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)).cast("long"))
    zero = F.lit(0).cast("long")
    copies = keyed.withColumn("_salt", F.explode(
        F.when(is_hot, F.sequence(zero, F.lit(salts - 1).cast("long"))).otherwise(F.array(zero))))
    return salted.join(copies, [key, "_salt"], how).drop("_salt")
