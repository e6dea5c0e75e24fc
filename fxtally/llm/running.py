"""Running totals in groups that may be larger than a task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxtally.llm.common import stored


def dealt_in_order(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Range-partition rows by ``group`` and ``order`` and store them with the number of their ``stretch``.

    A group of any size is cut into stretches of about one partition each.
    """
    return stored(rows.repartitionByRange(group, *order).withColumn("stretch", F.spark_partition_id()), name)


def with_running(dealt: DataFrame, group: str, order: list[str], name: str, total: Callable[[Column], Column], value: Column) -> DataFrame:
    """Add ``name``: ``total`` (``F.sum`` or ``F.bit_xor``) of ``value`` over a group's rows up to each row.

    ``dealt`` comes from ``dealt_in_order`` with the same ``group`` and ``order``,
    or adds columns to it.  Every stretch sums its own rows; what the group's
    earlier stretches amount to is added.  ``group`` must not be null, but may
    be a struct that holds nulls.
    """
    inside = Window.partitionBy(group, "stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    ends = dealt.withColumn("_value", value).groupBy(group, "stretch").agg(total(F.col("_value")).alias("_end"))
    before = ends.select(group, "stretch", total(F.col("_end")).over(earlier).alias("_before")).where("_before is not null")
    summed = dealt.withColumn("_value", value).withColumn("_inside", total(F.col("_value")).over(inside))
    # Only groups cut by a partition's end have earlier stretches: one row a partition at most.
    joined = summed.join(F.broadcast(before), [group, "stretch"], "left")
    before_it = F.coalesce("_before", F.lit(0))
    combined = F.col("_inside").bitwiseXOR(before_it) if total is F.bit_xor else F.col("_inside") + before_it
    return joined.withColumn(name, combined).drop("_value", "_inside", "_before")
