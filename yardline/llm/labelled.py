"""Labelled texts for training, a bounded sample that is the same on every run."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
LONGEST = 100_000  # characters; longer texts are scored whole but not trained on


def is_held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept for evaluation: a fifth of all, by a checksum of its id."""
    number = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(number.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_texts(documents: DataFrame, labels: DataFrame, label: str,
                   per_class: int) -> tuple[list[str], np.ndarray]:
    """Texts and their 0/1 ``label``: at most ``per_class`` of each class, none held out.

    The sample is drawn from the label table by a hash of the id; only its texts are
    then read, so what reaches the driver is bounded whatever the tables hold.
    """
    usable = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out("doc_id"))
    drawn = [usable.where(F.col(label) == y).select("doc_id", F.col(label).alias("y")).distinct()
                   .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for y in (0, 1)]
    ids = {r["doc_id"]: r["y"] for r in drawn[0].union(drawn[1]).collect()}  # 2 * per_class rows at most
    if not ids:
        return [], np.zeros(0)
    wanted = documents.sparkSession.createDataFrame([*ids.items()], "doc_id long, y int")
    rows = (documents.select("doc_id", "text").where(F.char_length("text") <= LONGEST)
                     .join(F.broadcast(wanted), "doc_id").toPandas())
    rows = rows.drop_duplicates("doc_id").sort_values("doc_id")
    return rows["text"].tolist(), rows["y"].to_numpy(float)
