"""Keep the current projection table up to date while scrapes arrive.

Projection files are read as a stream; every micro-batch is merged into the
current table with :func:`yardline.operators.upsert.upsert_newest` (newest
scrape per provider, player, season and week).  The stream's checkpoint
records which files were consumed.  Merging a batch again gives the same table, so
a restart neither loses nor doubles lines, several streams can feed one table, and
the result does not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardline.operators.upsert import read_current, upsert_newest
from yardline.plans.projections import PROJECTION_KEYS, PROJECTION_PARTITIONS

ORDER_COLUMN = "scraped_at"


def start_projection_stream(spark: SparkSession, source: str, table_path: str,
                            checkpoint_path: str, files_per_batch: int = 1,
                            available_now: bool = True, schema=None):
    """Start the stream over the parquet files landing in folder ``source``."""
    schema = schema or spark.read.parquet(source).schema
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
                   .parquet(source))

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_newest(batch.sparkSession, table_path, batch, PROJECTION_KEYS, ORDER_COLUMN,
                      partition_cols=PROJECTION_PARTITIONS,
                      return_table=False)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def maintain_latest_projections(spark: SparkSession, source: str, table_path: str,
                                checkpoint_path: str, files_per_batch: int = 1) -> DataFrame:
    """Consume every projection file available in folder ``source``, then return
    the current table."""
    query = start_projection_stream(spark, source, table_path, checkpoint_path, files_per_batch)
    query.awaitTermination()
    current = read_current(spark, table_path)
    if current is None:
        return spark.createDataFrame([], spark.read.parquet(source).schema)
    return current
