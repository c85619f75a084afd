"""Delimited-text input.

Two reading conventions are supported:

* :func:`read_delimited` keeps text exactly as written: only the bare token
  ``NA`` is missing, an empty quoted field stays the empty string, blanks and
  case are kept;
* :func:`read_delimited_trimmed` trims every text value and treats both an
  empty value and ``NA`` as missing, then casts to the wanted types (a value
  that does not convert becomes NULL).

Quotes follow RFC 4180 (a quote inside a quoted field is doubled).  Both
readers can write the typed result as parquet, so later jobs read columns
instead of re-parsing text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from yardline.functions.text import strip

PLAYER_SCHEMA = "player string, pname string, pos1 string, height int, weight int, dob string"
NA_TOKEN = "NA"


def _schema(spark: SparkSession, schema: str | StructType) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return spark.createDataFrame([], schema).schema


def read_delimited(spark: SparkSession, path: str, schema: str | StructType = PLAYER_SCHEMA,
                   null_token: str = NA_TOKEN, multiline: bool = False) -> DataFrame:
    """Read text with a header; only ``null_token`` is missing, text kept as written."""
    return spark.read.csv(path, schema=_schema(spark, schema), header=True, quote='"',
                          escape='"', nullValue=null_token, emptyValue="",
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                          multiLine=multiline, encoding="UTF-8")


def read_delimited_trimmed(spark: SparkSession, path: str,
                           schema: str | StructType = PLAYER_SCHEMA,
                           null_token: str = NA_TOKEN, multiline: bool = False) -> DataFrame:
    """Read text with a header; trim values, blank or ``null_token`` is missing."""
    typed = _schema(spark, schema)
    as_text = StructType([StructField(f.name, StringType()) for f in typed.fields])
    raw = spark.read.csv(path, schema=as_text, header=True, quote='"', escape='"',
                         ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                         multiLine=multiline, encoding="UTF-8")
    cols = []
    for f in typed.fields:
        t = strip(F.col(f.name))
        clean = F.when((t != F.lit("")) & (t != F.lit(null_token)), t)
        if not isinstance(f.dataType, StringType):
            clean = clean.try_cast(f.dataType)
        cols.append(clean.alias(f.name))
    return raw.select(*cols)


def write_typed(df: DataFrame, out_path: str) -> DataFrame:
    """Write ``df`` as parquet at a new path and return the table read back."""
    df.write.parquet(out_path)
    return df.sparkSession.read.parquet(out_path)


def csv_scan(spark: SparkSession, csv_path: str, out_path: str,
             schema: str | StructType = PLAYER_SCHEMA, multiline: bool = False) -> DataFrame:
    """Read a text table keeping blanks and case, store it typed, return it."""
    return write_typed(read_delimited(spark, csv_path, schema, multiline=multiline), out_path)


def csv_scan_trimmed(spark: SparkSession, csv_path: str, out_path: str,
                     schema: str | StructType = PLAYER_SCHEMA, multiline: bool = False) -> DataFrame:
    """Read a text table trimming values, store it typed, return it."""
    return write_typed(read_delimited_trimmed(spark, csv_path, schema, multiline=multiline), out_path)
