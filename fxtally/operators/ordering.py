"""Result ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_result(df: DataFrame, keys: tuple[str, ...] = ("date", "project_id")) -> DataFrame:
    """Global ascending sort by ``keys``, NULLs first.

    Reading a table back does not preserve this order; sort when reading.
    """
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])
