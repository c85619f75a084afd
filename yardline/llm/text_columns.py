"""Apply a Python function to every value of a column, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def for_each(function: Callable, column: Column | str, returns: str) -> Column:
    """``function`` of every value, NULL as None, as a column of the type ``returns``."""
    @F.pandas_udf(returns)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([function(x) for x in batch], dtype=object)
    return of(column)
