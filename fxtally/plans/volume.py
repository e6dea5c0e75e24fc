"""USD volume jobs over loaded events and rates.

The flagship, :func:`daily_project_volume`, reads as one lazy plan::

    scan events (ts, project_id, props, nums)
      -> per-row day, symbol and exact amount        (no shuffle)
      -> count and exact sum per (day, project, currency)
                                                     (partial agg, shuffle)
      -> left join to every rate row of that day and symbol
                                                     (broadcast when small)
      -> amount / rate, re-aggregated per (day, project)
                                                     (small shuffle)
      -> ordered by day, project

Aggregating before the join keeps amounts exact until the single
division and shrinks the joined side from events to currency groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxtally.functions.amounts import convert_to_usd

from fxtally.operators.aggregates import (
    CURRENCY_KEYS,
    daily_currency_totals,
    daily_project_totals,
    exact_sum,
    ordered_sum,
)
from fxtally.operators.amounts import EVENT_AMOUNTS_SQL, with_amounts, with_symbol
from fxtally.operators.joins import rates_left_join, with_usd
from fxtally.operators.ordering import order_result

RESULT_COLUMNS = ["date", "project_id", "num_transactions", "total_volume_usd"]


def priced_currency_totals(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Currency totals joined to their rate rows, with ``usd`` per row."""
    amounts = with_amounts(events.select("ts", "project_id", "props", "nums"))
    totals = daily_currency_totals(amounts)
    return with_usd(rates_left_join(totals, rates))


def daily_project_volume(events: DataFrame, rates: DataFrame, ordered: bool = True) -> DataFrame:
    """Transaction count and USD volume per UTC day and project.

    A currency group with k matching rate rows counts k times, one with
    none counts once; its USD terms are summed skipping NULLs, giving NULL
    (not 0) when nothing is priced.  A matched zero rate raises.
    """
    result = daily_project_totals(priced_currency_totals(events, rates)).select(*RESULT_COLUMNS)
    return order_result(result) if ordered else result


def currency_totals(events: DataFrame) -> DataFrame:
    """Count and exact native total per (date, project_id, currency_symbol), unconverted."""
    return daily_currency_totals(with_amounts(events.select("ts", "project_id", "props", "nums")))


def daily_project_currency_volume(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Drill-down of the flagship per (date, project_id, currency_symbol).

    ``num_transactions`` and ``currency_value`` are not multiplied by rate
    matches; ``rate_rows`` says how many rate rows matched and
    ``volume_usd`` sums ``currency_value / rate`` over them.  The
    re-aggregation reuses the hash partitioning of the currency totals,
    so it adds no shuffle.
    """
    priced = priced_currency_totals(events, rates)
    return priced.groupBy(*CURRENCY_KEYS).agg(
        F.first("num_transactions").alias("num_transactions"),
        F.first("currency_value").alias("currency_value"),
        F.sum("rate_row").cast("bigint").alias("rate_rows"),
        ordered_sum(F.col("usd")).alias("volume_usd"),
    )


def daily_currency_volume_usd(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Per (date, currency_symbol) across projects: count, native total, rate rows, USD."""
    amounts = with_amounts(events.select("ts", "props", "nums"))
    totals = amounts.groupBy("date", "currency_symbol").agg(
        F.count(F.lit(1)).alias("num_transactions"),
        exact_sum(F.col("amount"), "currency_value"),
    )
    priced = with_usd(rates_left_join(totals, rates))
    return priced.groupBy("date", "currency_symbol").agg(
        F.first("num_transactions").alias("num_transactions"),
        F.first("currency_value").alias("currency_value"),
        F.sum("rate_row").cast("bigint").alias("rate_rows"),
        ordered_sum(F.col("usd")).alias("volume_usd"),
    )


def event_usd_values(events: DataFrame, rates: DataFrame) -> DataFrame:
    """USD value of every event under each matching daily rate row.

    One row per (event row, matching rate row); an unmatched event gives
    one row with NULL rate.  Spark broadcasts rates below its own size
    threshold, so the events are not shuffled.
    """
    amounts = with_amounts(events.select("ident", "ts", "project_id", "props", "nums"))
    joined = rates_left_join(amounts, rates)
    return with_usd(joined, "amount").select(
        "ident", "project_id", "date", "currency_symbol", "amount", "rate",
        F.col("usd").alias("usd_value"),
    )


def _priced_keys(rates: DataFrame) -> DataFrame:
    """Distinct (date, symbol) having at least one non-NULL rate."""
    return (
        rates.where(F.col("rate").isNotNull() & F.col("date").isNotNull()
                    & F.col("symbol").isNotNull())
        .select(F.col("date").alias("_p_date"), F.col("symbol").alias("_p_symbol"))
        .distinct()
    )


def unpriced_volume(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Per (date, currency_symbol): the rows left out of USD volume for lack of a rate.

    Events are first reduced to currency groups, so the anti-join and the
    distinct-project count run over groups, not events.
    """
    amounts = with_amounts(events.select("ts", "project_id", "props", "nums"))
    totals = daily_currency_totals(amounts)
    keys = _priced_keys(rates)
    unpriced = totals.join(
        keys,
        (totals["date"] == keys["_p_date"]) & (totals["currency_symbol"] == keys["_p_symbol"]),
        "left_anti",
    )
    # After the first aggregation each row is one project of its
    # (date, currency), so counting non-NULL project ids counts distinct ones.
    return unpriced.groupBy("date", "currency_symbol").agg(
        F.sum("num_transactions").alias("num_transactions"),
        exact_sum(F.col("currency_value"), "currency_value"),
        F.count("project_id").alias("projects"),
    )


def rate_gap_fill_preview(events: DataFrame, rates: DataFrame) -> DataFrame:
    """For each unpriced (date, currency), the nearest rates before and after it.

    Sizes what carrying rates forward would add, without changing the
    volume rules: ``carried_volume_usd`` is ``currency_value`` divided by
    the nearest earlier day's rate.  A day's rate is the mean of its
    non-NULL, non-zero rate rows (a zero rate prices nothing).  Only groups
    with a non-NULL date and symbol are listed.  The lookup is a window over one symbol's days (priced and
    unpriced), so its size follows the calendar, not the events, and no
    pairs of days are formed.
    """
    gaps = unpriced_volume(events, rates).where(
        F.col("date").isNotNull() & F.col("currency_symbol").isNotNull()
    )
    daily = (
        rates.where((F.col("rate") != 0) & F.col("date").isNotNull()
                    & F.col("symbol").isNotNull())
        .groupBy(F.col("symbol").alias("currency_symbol"), "date")
        .agg(F.avg("rate").alias("day_rate"))
    )
    days = gaps.select(
        "currency_symbol", "date", "num_transactions", "currency_value",
        F.lit(None).cast("double").alias("day_rate"),
    ).unionByName(
        daily.select(
            "currency_symbol", "date",
            F.lit(None).cast("bigint").alias("num_transactions"),
            F.lit(None).cast("decimal(38,9)").alias("currency_value"),
            "day_rate",
        )
    )
    before = Window.partitionBy("currency_symbol").orderBy("date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    after = Window.partitionBy("currency_symbol").orderBy("date").rowsBetween(
        1, Window.unboundedFollowing
    )
    rated_day = F.when(F.col("day_rate").isNotNull(), F.col("date"))
    looked_up = days.select(
        "*",
        F.last(rated_day, ignorenulls=True).over(before).alias("prev_rate_date"),
        F.last(F.col("day_rate"), ignorenulls=True).over(before).alias("prev_rate"),
        F.first(rated_day, ignorenulls=True).over(after).alias("next_rate_date"),
        F.first(F.col("day_rate"), ignorenulls=True).over(after).alias("next_rate"),
    )
    return looked_up.where(F.col("num_transactions").isNotNull()).select(
        "date", "currency_symbol", "num_transactions", "currency_value",
        "prev_rate_date", "prev_rate", "next_rate_date", "next_rate",
        convert_to_usd(F.col("currency_value"), F.col("prev_rate")).alias("carried_volume_usd"),
    )


def volume_reconciliation(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Per day: event rows against the transactions the volume job reports.

    ``inflation`` is exactly the extra counts caused by (date, symbol)
    pairs with more than one rate row.
    """
    per_currency = with_symbol(events.select("ts", "props")).groupBy("date", "currency_symbol").agg(
        F.count(F.lit(1)).alias("events")
    )
    rate_rows = (
        rates.where(F.col("date").isNotNull() & F.col("symbol").isNotNull())
        .groupBy(F.col("date").alias("_r_date"), F.col("symbol").alias("_r_symbol"))
        .agg(F.count(F.lit(1)).alias("_k"))
    )
    joined = per_currency.join(
        rate_rows,
        (per_currency["date"] == rate_rows["_r_date"])
        & (per_currency["currency_symbol"] == rate_rows["_r_symbol"]),
        "left",
    )
    reported = F.col("events") * F.greatest(F.coalesce(F.col("_k"), F.lit(0)), F.lit(1))
    out = joined.groupBy("date").agg(
        F.sum("events").alias("events"),
        F.sum(reported).alias("reported_transactions"),
    )
    return out.withColumn(
        "inflation", F.col("reported_transactions") - F.col("events")
    )


# Reference SQL (DuckDB dialect) over market_events and fx_rates.
DAILY_PROJECT_VOLUME_SQL = f"""
with amounts as ({EVENT_AMOUNTS_SQL}),
totals as (
  select date, project_id, currency_symbol, count(*) as n, sum(amount) as v
  from amounts group by all
)
select t.date, t.project_id, cast(sum(t.n) as bigint) as num_transactions,
       list_reduce(list_sort(list(cast(t.v as double) / r.rate)
                             filter (where t.v is not null and r.rate is not null)),
                   lambda a, b: a + b) as total_volume_usd
from totals t left join fx_rates r on t.date = r.date and t.currency_symbol = r.symbol
group by t.date, t.project_id
order by t.date nulls first, t.project_id nulls first
"""

DAILY_CURRENCY_TOTALS_SQL = f"""
with amounts as ({EVENT_AMOUNTS_SQL})
select date, project_id, currency_symbol, count(*) as num_transactions,
       sum(amount) as currency_value
from amounts group by all
"""

DAILY_PROJECT_CURRENCY_VOLUME_SQL = f"""
with totals as ({DAILY_CURRENCY_TOTALS_SQL})
select t.date, t.project_id, t.currency_symbol, any_value(t.num_transactions) as num_transactions,
       any_value(t.currency_value) as currency_value, count(r.symbol) as rate_rows,
       list_reduce(list_sort(list(cast(t.currency_value as double) / r.rate)
                             filter (where t.currency_value is not null and r.rate is not null)),
                   lambda a, b: a + b) as volume_usd
from totals t left join fx_rates r on t.date = r.date and t.currency_symbol = r.symbol
group by t.date, t.project_id, t.currency_symbol
"""

DAILY_CURRENCY_VOLUME_USD_SQL = f"""
with amounts as ({EVENT_AMOUNTS_SQL}),
totals as (
  select date, currency_symbol, count(*) as num_transactions, sum(amount) as currency_value
  from amounts group by all
)
select t.date, t.currency_symbol, any_value(t.num_transactions) as num_transactions,
       any_value(t.currency_value) as currency_value, count(r.symbol) as rate_rows,
       list_reduce(list_sort(list(cast(t.currency_value as double) / r.rate)
                             filter (where t.currency_value is not null and r.rate is not null)),
                   lambda a, b: a + b) as volume_usd
from totals t left join fx_rates r on t.date = r.date and t.currency_symbol = r.symbol
group by t.date, t.currency_symbol
"""

EVENT_USD_VALUES_SQL = f"""
with amounts as ({EVENT_AMOUNTS_SQL})
select a.ident, a.project_id, a.date, a.currency_symbol, a.amount, r.rate,
       cast(a.amount as double) / r.rate as usd_value
from amounts a left join fx_rates r on a.date = r.date and a.currency_symbol = r.symbol
"""

UNPRICED_VOLUME_SQL = f"""
with amounts as ({EVENT_AMOUNTS_SQL})
select date, currency_symbol, count(*) as num_transactions, sum(amount) as currency_value,
       count(distinct project_id) as projects
from amounts a
where not exists (select 1 from fx_rates r where r.date = a.date
                  and r.symbol = a.currency_symbol and r.rate is not null)
group by all
"""

VOLUME_RECONCILIATION_SQL = f"""
with amounts as ({EVENT_AMOUNTS_SQL}),
k as (select date, symbol, count(*) as k from fx_rates group by all)
select a.date, count(*) as events,
       cast(sum(greatest(coalesce(k.k, 0), 1)) as bigint) as reported_transactions,
       cast(sum(greatest(coalesce(k.k, 0), 1)) as bigint) - count(*) as inflation
from amounts a left join k on a.date = k.date and a.currency_symbol = k.symbol
group by a.date
"""

RATE_GAP_FILL_PREVIEW_SQL = f"""
with gaps as (
  select * from ({UNPRICED_VOLUME_SQL}) u where date is not null and currency_symbol is not null
),
daily as (
  select symbol as currency_symbol, date, avg(rate) as day_rate from fx_rates
  where rate <> 0 and date is not null and symbol is not null group by all
),
days as (
  select currency_symbol, date, num_transactions, currency_value, cast(null as double) as day_rate
  from gaps
  union all
  select currency_symbol, date, null, null, day_rate from daily
),
looked_up as (
  select *,
    last_value(case when day_rate is not null then date end ignore nulls) over before_day
      as prev_rate_date,
    last_value(day_rate ignore nulls) over before_day as prev_rate,
    first_value(case when day_rate is not null then date end ignore nulls) over after_day
      as next_rate_date,
    first_value(day_rate ignore nulls) over after_day as next_rate
  from days
  window before_day as (partition by currency_symbol order by date
                        rows between unbounded preceding and 1 preceding),
         after_day as (partition by currency_symbol order by date
                       rows between 1 following and unbounded following)
)
select date, currency_symbol, num_transactions, currency_value, prev_rate_date, prev_rate,
       next_rate_date, next_rate, cast(currency_value as double) / prev_rate as carried_volume_usd
from looked_up where num_transactions is not null
"""
