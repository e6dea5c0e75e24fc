"""Aggregations of the volume job.

Both are plain ``groupBy`` aggregates, so Spark combines map-side before
the shuffle: a hot project or symbol sends one partial row per task, not
its events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CURRENCY_KEYS = ["date", "project_id", "currency_symbol"]
PROJECT_KEYS = ["date", "project_id"]


def exact_sum(value: Column, name: str) -> Column:
    """Exact decimal sum that skips NULLs and raises on overflow.

    NULL when every value is NULL.  Overflow is detected explicitly so the
    result does not depend on ANSI mode.
    """
    total = F.try_sum(value)
    return F.when(
        (F.count(value) > 0) & total.isNull(),
        F.raise_error(F.lit(f"{name}: sum exceeds decimal(38,9)")),
    ).otherwise(total).alias(name)


def ordered_sum(value: Column) -> Column:
    """Sum of doubles added in one fixed order, skipping NULLs; NULL when none.

    Floating-point addition depends on order, and Spark's order depends on
    partitioning and task timing.  The terms are sorted and folded left to
    right, so a total is the same on any cluster and in any run.  Use it
    for sums over already-aggregated groups: the terms of one output row
    are its currency groups and rate rows, not its events.
    """
    terms = F.array_sort(F.collect_list(value))
    folded = F.aggregate(
        F.slice(terms, 2, F.greatest(F.size(terms) - 1, F.lit(0))),
        F.element_at(terms, 1),
        lambda total, term: total + term,
    )
    return F.when(F.size(terms) > 0, folded)


def daily_currency_totals(amounts: DataFrame) -> DataFrame:
    """Count and exact native total per (date, project_id, currency_symbol).

    Every input row counts, whatever its amount; NULL keys form their own
    groups.
    """
    return amounts.groupBy(*CURRENCY_KEYS).agg(
        F.count(F.lit(1)).alias("num_transactions"),
        exact_sum(F.col("amount"), "currency_value"),
    )


def daily_project_totals(priced: DataFrame) -> DataFrame:
    """Re-aggregate priced currency groups per (date, project_id).

    ``priced`` has one row per (currency group, matched rate row) with
    ``num_transactions`` and ``usd``.  The USD sum skips NULL terms and is
    NULL, never 0, when no term is priced; it adds the terms in a fixed
    order (see :func:`ordered_sum`).
    """
    return priced.groupBy(*PROJECT_KEYS).agg(
        F.sum("num_transactions").alias("num_transactions"),
        ordered_sum(F.col("usd")).alias("total_volume_usd"),
    )
