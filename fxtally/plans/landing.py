"""Landed event files: strict scan, validation and landing-day impact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtally.functions.dates import event_date
from fxtally.operators.aggregates import exact_sum
from fxtally.operators.amounts import with_amounts
from fxtally.operators.joins import rates_left_join, with_usd
from fxtally.sources.events_csv import landing_day, parse_event_lines, validate_event_files


def events_csv_scan(lines: DataFrame) -> DataFrame:
    """Typed events with their source ``file_name`` and ``line_no``; fails on a bad line."""
    return parse_event_lines(lines)


def events_csv_validate(lines: DataFrame) -> DataFrame:
    """Per file: data lines, bad lines, header check, first bad line; never fails."""
    return validate_event_files(lines)


def landing_day_impact(lines: DataFrame) -> DataFrame:
    """For each landing day, the UTC event days its lines fall on.

    ``late`` marks event days before the landing day: the results of
    those days need recomputing when the files are merged.
    """
    events = parse_event_lines(lines).select(
        landing_day(F.col("file_name")).alias("landing_day"),
        event_date(F.col("ts")).alias("event_date"),
        "file_name",
    )
    out = events.groupBy("landing_day", "event_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("file_name").alias("files"),
    )
    return out.withColumn("late", F.col("event_date") < F.col("landing_day"))


def late_volume_revision(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Per UTC event day, how much of its rows and USD volume landed on a later day.

    A row is late when its event day is before the landing day of its
    file; a row without a time is never late.  Volumes follow the daily
    volume rules (currency groups priced with every matching rate row, NULL
    when nothing is priced), split into late and on-time groups.
    ``late_volume_share`` is ``late_volume_usd / volume_usd`` (NULL when the
    day has no priced volume, or it sums to 0): the part of a day's first
    published volume that later files revised.
    """
    events = parse_event_lines(lines).withColumn("landing_day", landing_day(F.col("file_name")))
    amounts = with_amounts(events.select("ts", "project_id", "props", "nums", "landing_day"))
    amounts = amounts.withColumn(
        "late", F.coalesce(F.col("date") < F.col("landing_day"), F.lit(False))
    )
    totals = amounts.groupBy("date", "project_id", "currency_symbol", "late").agg(
        F.count(F.lit(1)).alias("num_transactions"),
        exact_sum(F.col("amount"), "currency_value"),
    )
    rows = totals.groupBy("date").agg(
        F.sum("num_transactions").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("num_transactions"))), F.lit(0))
        .alias("late_rows"),
    )
    priced = with_usd(rates_left_join(totals, rates))
    # A day spans every project, so its terms grow with the number of
    # projects: sum them with a partial aggregate rather than an ordered list.
    volume = priced.groupBy(F.col("date").alias("_day")).agg(
        F.sum("usd").alias("volume_usd"),
        F.sum(F.when(F.col("late"), F.col("usd"))).alias("late_volume_usd"),
    )
    joined = rows.join(volume, rows["date"].eqNullSafe(volume["_day"]), "left")
    share = F.when(F.col("volume_usd") != 0, F.col("late_volume_usd") / F.col("volume_usd"))
    return joined.select(
        "date", "rows", "late_rows", "volume_usd", "late_volume_usd",
        share.alias("late_volume_share"),
    )
