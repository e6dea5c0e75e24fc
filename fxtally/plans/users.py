"""Reports on users: distinct counts from mergeable summaries, and how far users get."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxtally.functions.dates import event_date
from fxtally.plans.apps import app_name

# Size of a summary, as the binary logarithm of its registers: 16 KB at most,
# with a standard error of about 0.8 percent.
SUMMARY_SIZE = 14
SUMMARY_SCHEMA = "app string, users binary, date date"


def daily_user_summaries(events: DataFrame) -> DataFrame:
    """A sketch of the distinct users of each app and UTC day: ``app, users, date``."""
    active = events.where("ts is not null and user_id is not null and app is not null")
    return active.groupBy(app_name(F.col("app")).alias("app"), event_date(F.col("ts")).alias("date")).agg(
        F.hll_sketch_agg("user_id", SUMMARY_SIZE).alias("users")
    ).select("app", "users", "date")


def add_users(spark: SparkSession, events: DataFrame, path: str) -> DataFrame:
    """Add the users of ``events`` to the summaries stored at ``path`` and return all summaries.

    Only the days of these events are rewritten.  Adding the same events again
    changes nothing, so a run that failed is simply repeated.
    """
    new = daily_user_summaries(events)
    try:
        stored = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
        new = stored.join(new.select("date").distinct(), "date", "left_semi").unionByName(new)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
    merged = new.groupBy("app", "date").agg(F.hll_union_agg("users").alias("users")).select("app", "users", "date")
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def distinct_users_rollup(summaries: DataFrame) -> DataFrame:
    """Users per app and day, week (from Monday) and month, from daily summaries alone."""
    periods = F.array(*[
        F.struct(F.lit(period).alias("period"), F.trunc("date", period).alias("first_day") if period != "day" else F.col("date").alias("first_day"))
        for period in ("day", "week", "month")
    ])
    return summaries.select("app", "users", F.inline(periods)).groupBy("app", "period", "first_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users")
    )


def event_funnel(
    events: DataFrame, steps: Sequence[str] = ("item_purchased", "listing_sold", "land_rented"), within_hours: int = 30 * 24
) -> DataFrame:
    """How many users get from each kind of event to the next, by the month of their first one.

    A user reaches a step by an event of its kind that follows one that reached
    the step before, later than it by at most ``within_hours``.  Events at the same
    instant don't follow each other.  ``first_month`` is the UTC month of the
    user's first event of the first kind.  Rows without a time, user or kind are
    ignored, and repeated rows change nothing.
    """
    wanted = events.where(F.col("event").isin(*steps)).where("ts is not null and user_id is not null")
    moments = wanted.select("user_id", "event", F.unix_micros("ts").alias("at")).distinct()
    recent = Window.partitionBy("user_id").orderBy("at").rangeBetween(-within_hours * 3_600_000_000, -1)
    reached = moments.withColumn("step_1", F.col("event") == steps[0])
    for i, kind in enumerate(steps[1:], start=2):
        before = F.coalesce(F.bool_or(f"step_{i - 1}").over(recent), F.lit(False))
        reached = reached.withColumn(f"step_{i}", (F.col("event") == kind) & before)
    numbers = range(1, len(steps) + 1)
    users = reached.groupBy("user_id").agg(
        F.min(F.when(F.col("step_1"), F.col("at"))).alias("first"), *[F.bool_or(f"step_{i}").alias(f"step_{i}") for i in numbers]
    )
    month = F.trunc(event_date(F.timestamp_micros("first")), "month").alias("first_month")
    counts = users.where("step_1").groupBy(month).agg(*[F.count_if(f"step_{i}").alias(f"step_{i}") for i in numbers])
    rows = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(kind).alias("event"), F.col(f"step_{i}").alias("users")) for i, kind in zip(numbers, steps)])
    return counts.select("first_month", "step_1", F.inline(rows)).select("first_month", "step", "event", "users", (F.col("users") / F.col("step_1")).alias("share"))
