"""Reports per app: daily volume, and how many users come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxtally.functions.dates import event_date
from fxtally.operators.aggregates import exact_sum, ordered_sum
from fxtally.operators.amounts import with_amounts
from fxtally.operators.joins import rates_left_join, with_usd


def app_name(app: Column) -> Column:
    """App name in lower case without trailing spaces; other spaces stay."""
    return F.rtrim(F.lower(app))


def volume_by_app(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Transaction count and USD volume per UTC day and app.

    The rules are those of the daily project volume, with the app in the
    place of the project: amounts are summed exactly per currency before
    they are priced, and the volume is NULL when nothing was priced.
    """
    amounts = with_amounts(events.select("ts", app_name(F.col("app")).alias("app"), "props", "nums"))
    totals = amounts.groupBy("date", "app", "currency_symbol").agg(
        F.count(F.lit(1)).alias("num_transactions"),
        exact_sum(F.col("amount"), "currency_value"),
    )
    return with_usd(rates_left_join(totals, rates)).groupBy("date", "app").agg(
        F.sum("num_transactions").alias("num_transactions"),
        ordered_sum(F.col("usd")).alias("total_volume_usd"),
    )


def user_retention(events: DataFrame) -> DataFrame:
    """Per app and month of first activity, the users active in each later month.

    Any event makes its user active in the app for the UTC month.  Rows
    without a time, user or app are ignored.  Events are reduced to the set
    of months per app and user before the only large shuffle, so a busy user
    or a repeated row weighs no more than any other.
    """
    active = events.where("ts is not null and user_id is not null and app is not null").select(
        app_name(F.col("app")).alias("app"), "user_id", F.trunc(event_date(F.col("ts")), "month").alias("month")
    )
    users = active.groupBy("app", "user_id").agg(F.collect_set("month").alias("months"))
    seen = users.select("app", F.array_min("months").alias("first_month"), F.explode("months").alias("month"))
    number = lambda day: F.year(day) * 12 + F.month(day)
    later = (number(F.col("month")) - number(F.col("first_month"))).alias("months_later")
    counts = seen.groupBy("app", "first_month", later).agg(F.count(F.lit(1)).alias("users"))
    first = F.max(F.when(F.col("months_later") == 0, F.col("users"))).over(Window.partitionBy("app", "first_month"))
    return counts.withColumn("share", F.col("users") / first)


# Reference SQL (DuckDB dialect) over a table named market_events.
USER_RETENTION_SQL = """
with active as (
  select distinct rtrim(lower(app), ' ') as app, user_id,
         cast(date_trunc('month', timezone('UTC', ts)) as date) as month
  from market_events where ts is not null and user_id is not null and app is not null
),
firsts as (select app, user_id, min(month) as first_month from active group by all),
counts as (
  select app, first_month, cast(datediff('month', first_month, month) as integer) as months_later,
         count(*) as users
  from active join firsts using (app, user_id) group by all
)
select c.*, c.users / f.users as share
from counts c join counts f on c.app = f.app and c.first_month = f.first_month and f.months_later = 0
"""
