"""Reports on USD volume at other levels than day and project."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxtally.operators.aggregates import exact_sum, ordered_sum
from fxtally.operators.amounts import with_amounts
from fxtally.operators.joins import rates_left_join, with_usd
from fxtally.plans.apps import app_name
from fxtally.plans.volume import daily_project_volume


def volume_cube(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Transaction count and USD volume at every level of day, app and project.

    Each of the three is kept apart or taken together, which gives eight
    levels.  A column taken together is NULL; ``all_dates``, ``all_apps`` and
    ``all_projects`` tell that from a NULL of the events.  Events are priced at
    their own day's rates, once, before they are summed for all levels in one
    pass.  Without events there are no rows.
    """
    kept = ["date", "app", "project_id"]
    amounts = with_amounts(events.select("ts", app_name(F.col("app")).alias("app"), "project_id", "props", "nums"))
    totals = amounts.groupBy(*kept, "currency_symbol").agg(
        F.count(F.lit(1)).alias("num_transactions"), exact_sum(F.col("amount"), "currency_value")
    )
    priced = with_usd(rates_left_join(totals, rates)).groupBy(*kept).agg(
        F.sum("num_transactions").alias("num_transactions"), ordered_sum(F.col("usd")).alias("usd")
    )
    together = [(F.grouping(c) == 1).alias(f"all_{c.removesuffix('_id')}s") for c in kept]
    # A grand total has one term for every day, app and project: summed in parts, not as one sorted list.
    cube = priced.cube(*kept).agg(*together, F.sum("num_transactions").alias("num_transactions"), F.sum("usd").alias("total_volume_usd"))
    return cube.select(*kept, "all_dates", "all_apps", "all_projects", "num_transactions", "total_volume_usd")


def weekly_project_ranking(events: DataFrame, rates: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` projects of each week by USD volume, and where each stood the week before.

    Weeks begin on Monday.  Equal volumes share a rank, so a week may have more
    rows.  A project without any priced volume isn't ranked that week; rows
    without a day or project are left out.
    """
    days = daily_project_volume(events, rates, ordered=False).where("date is not null and project_id is not null")
    weeks = days.groupBy(F.trunc("date", "week").alias("week"), "project_id").agg(
        ordered_sum(F.col("total_volume_usd")).alias("volume_usd"), F.sum("num_transactions").alias("num_transactions")
    )
    rank = F.rank().over(Window.partitionBy("week").orderBy(F.desc("volume_usd"))).cast("bigint")
    ranked = weeks.where("volume_usd is not null").withColumn("rank", rank)
    before = ranked.select(F.date_add("week", 7).alias("week"), "project_id", F.col("rank").alias("previous_rank"), F.col("volume_usd").alias("previous_volume_usd"))
    listed = ranked.where(F.col("rank") <= top).join(before, ["week", "project_id"], "left")
    return listed.select("week", "project_id", "rank", "volume_usd", "num_transactions", "previous_rank", "previous_volume_usd")
