"""Profile of text columns before they are loaded: the narrowest type that fits each one.

Every column is turned into (column, value) rows and equal values are counted first, so a
value is looked at once however often it occurs, and a column of one repeated value
makes no large task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.functions.text import strip
from yardline.sources.csv import NA_TOKEN

# from narrow to wide: whatever fits a type also fits those after it
TYPES = ("int", "bigint", "double", "string")
WHOLE = r"^-?[0-9]+\z"
DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def read_text_columns(spark, path: str, multiline: bool = False) -> DataFrame:
    """A delimited text file with a header, every column as text."""
    return spark.read.csv(path, header=True, quote='"', escape='"', emptyValue="", multiLine=multiline,
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, encoding="UTF-8")


def profile_columns(table: DataFrame, null_token: str = NA_TOKEN) -> DataFrame:
    """``column_name, type, lines, missing, distinct_values`` of a table of text columns.

    Surrounding white space is ignored.  An empty value or ``null_token`` is missing and has no
    say in the type; a column without any value is text.  Numbers too long for a
    type take the next one.  A table without lines has no rows.
    """
    fields = F.array(*[F.struct(F.lit(name).alias("column_name"), strip(table[f"`{name}`"]).alias("value"))
                       for name in table.columns])
    cells = table.select(F.explode(fields).alias("cell")).select("cell.*")
    present = F.when(~F.col("value").isin("", null_token), F.col("value"))
    counted = cells.select("column_name", present.alias("value")).groupBy("column_name", "value").agg(
        F.count("*").alias("lines"))
    value = F.col("value")
    width = (F.when(value.isNull(), None)
             .when(value.rlike(WHOLE) & value.try_cast("int").isNotNull(), 0)
             .when(value.rlike(WHOLE) & value.try_cast("bigint").isNotNull(), 1)
             .when(value.rlike(DECIMAL), 2).otherwise(3))
    widest = F.coalesce(F.max(width), F.lit(len(TYPES) - 1))
    return counted.groupBy("column_name").agg(
        F.get(F.array(*map(F.lit, TYPES)), widest).alias("type"), F.sum("lines").alias("lines"),
        F.coalesce(F.sum(F.when(value.isNull(), F.col("lines"))), F.lit(0)).alias("missing"),
        F.count("value").alias("distinct_values"))
