"""Joining currency totals to daily exchange rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtally.functions.amounts import convert_to_usd


def rates_left_join(totals: DataFrame, rates: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Left-join currency totals to every rate row of the same day and symbol.

    Symbols match exactly and NULL keys never match.  Nothing is
    deduplicated: a (date, symbol) with k rate rows yields k output rows, so
    repeated rates inflate counts and volumes downstream.  Unmatched totals
    survive once with a NULL rate.  Adds ``rate`` and ``rate_row`` (1 for a
    matched rate row, 0 otherwise).  The join has no hint: Spark broadcasts
    rates below its own size threshold and shuffles larger ones.  Columns named
    in ``also`` must be equal on both sides too.
    """
    r = rates.select(
        F.col("date").alias("_r_date"),
        F.col("symbol").alias("_r_symbol"),
        F.col("rate"),
        F.lit(1).alias("rate_row"),
        *[F.col(c).alias(f"_r_{c}") for c in also],
    )
    same = (totals["date"] == r["_r_date"]) & (totals["currency_symbol"] == r["_r_symbol"])
    for c in also:
        same &= totals[c] == r[f"_r_{c}"]
    joined = totals.join(r, same, "left").drop("_r_date", "_r_symbol", *[f"_r_{c}" for c in also])
    return joined.withColumn(
        "rate_row", F.coalesce(F.col("rate_row"), F.lit(0))
    )


def with_usd(joined: DataFrame, value: str = "currency_value") -> DataFrame:
    """Add ``usd`` = value / rate; a matched zero rate with a value raises."""
    return joined.withColumn("usd", convert_to_usd(F.col(value), F.col("rate")))
