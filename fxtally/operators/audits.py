"""Data-quality profiles of events and rates.

They explain gaps and inflation in the volume result: missing or
repeated rates, repeated event rows, odd amounts and misspelled symbols.
Every profile is a two-level aggregate with map-side combining, so a hot
project or symbol never lands whole on one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtally import schemas
from fxtally.functions.amounts import fraction_digits
from fxtally.functions.symbols import DEFAULT_SYMBOL_ALIASES, folded_symbol
from fxtally.operators.amounts import EVENT_AMOUNTS_SQL, with_amounts, with_symbol

DEFAULT_SPAN = (dt.date(2024, 1, 1), dt.date(2024, 6, 30))


def rate_coverage(
    rates: DataFrame,
    first_day: dt.date = DEFAULT_SPAN[0],
    last_day: dt.date = DEFAULT_SPAN[1],
) -> DataFrame:
    """Per symbol: how completely the daily rate series covers [first_day, last_day].

    Rows with a NULL date or symbol are ignored.  ``days_rated`` counts days
    in the span with a non-NULL rate and ``days_missing`` the rest of the
    span; ``days_repeated`` counts days in the span with two or more rows.
    """
    if last_day < first_day:
        raise ValueError("last_day is before first_day")
    span_days = (last_day - first_day).days + 1
    keyed = rates.where(F.col("date").isNotNull() & F.col("symbol").isNotNull())
    per_day = keyed.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rate").alias("n_rated"),
        F.count_if(F.col("rate") == 0).alias("n_zero"),
    )
    in_span = F.col("date").between(F.lit(first_day), F.lit(last_day))
    return per_day.groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(in_span & (F.col("n_rated") > 0)).alias("days_rated"),
        (F.lit(span_days) - F.count_if(in_span & (F.col("n_rated") > 0))).alias("days_missing"),
        F.count_if(in_span & (F.col("n_rows") >= 2)).alias("days_repeated"),
        F.coalesce(F.sum(F.when(in_span, F.col("n_zero"))), F.lit(0)).alias("zero_rate_rows"),
    )


def rate_duplicates(rates: DataFrame) -> DataFrame:
    """(date, symbol) pairs, both non-NULL, with more than one rate row."""
    keyed = rates.where(F.col("date").isNotNull() & F.col("symbol").isNotNull())
    return (
        keyed.groupBy("date", "symbol")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("rate").alias("distinct_rates"),
            F.min("rate").alias("min_rate"),
            F.max("rate").alias("max_rate"),
        )
        .where(F.col("n_rows") >= 2)
    )


def duplicate_event_rows(events: DataFrame) -> DataFrame:
    """Event rows delivered more than once, identical in all sixteen columns.

    NULL equals NULL and text compares exactly.  One output row per
    repeated row with its number of ``copies``.
    """
    return (
        events.groupBy(*schemas.EVENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("ident", "ts", "project_id", "copies")
    )


def _off_case(raw):
    trimmed = F.regexp_replace(raw, r"(?U)^\s+|\s+$", "")
    return raw.isNotNull() & (raw != F.upper(trimmed))


def amount_quality(events: DataFrame) -> DataFrame:
    """Per project: rows whose amount or symbol explains a volume gap.

    ``rounded_amount`` counts amount text with more than nine fraction
    digits (rounded on load); ``matic_scaled`` counts raw ``MATIC`` amounts
    divided by 10^18; ``off_case_symbol`` counts symbols that differ from
    their trimmed upper-case form.
    """
    rows = with_amounts(events.select("ts", "project_id", "props", "nums"))
    amount = F.col("amount")
    raw = F.col("raw_symbol")
    return rows.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(amount.isNull()).alias("no_amount"),
        F.count_if(amount < 0).alias("negative_amount"),
        F.count_if(fraction_digits(F.col("amount_text")) > 9).alias("rounded_amount"),
        F.count_if((raw == "MATIC") & amount.isNotNull()).alias("matic_scaled"),
        F.count_if(_off_case(raw)).alias("off_case_symbol"),
    )


def currency_symbol_profile(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Every raw symbol seen in events: normalized form, rows priced, near rated symbol.

    ``near_symbol`` suggests the rated symbol a non-rated raw symbol most
    likely means, after NFKC folding, trimming, upper-casing and aliasing.
    Events are reduced to (raw_symbol, date) groups before any join, and
    the Python folding runs over distinct symbols only.
    """
    per_day = with_symbol(events.select("ts", "props")).groupBy(
        "raw_symbol", "currency_symbol", "date"
    ).agg(F.count(F.lit(1)).alias("n"))

    priced = (
        rates.where(F.col("rate").isNotNull() & F.col("date").isNotNull()
                    & F.col("symbol").isNotNull())
        .select(F.col("date").alias("_p_date"), F.col("symbol").alias("_p_symbol"))
        .distinct()
        .withColumn("_priced", F.lit(True))
    )
    flagged = per_day.join(
        priced,
        (per_day["date"] == priced["_p_date"]) & (per_day["currency_symbol"] == priced["_p_symbol"]),
        "left",
    )
    per_symbol = flagged.groupBy("raw_symbol", "currency_symbol").agg(
        F.sum("n").alias("events"),
        F.coalesce(F.sum(F.when(F.col("_priced"), F.col("n"))), F.lit(0)).alias("priced_events"),
    )

    rated = rates.where(F.col("symbol").isNotNull()).select(F.col("symbol").alias("_rated")).distinct()
    with_rated = per_symbol.join(rated, per_symbol["currency_symbol"] == rated["_rated"], "left")
    with_rated = with_rated.withColumn("rated_symbol", F.col("_rated").isNotNull()).drop("_rated")

    with_fold = with_rated.withColumn(
        "_folded",
        F.when(~F.col("rated_symbol"), folded_symbol(F.col("raw_symbol"), DEFAULT_SYMBOL_ALIASES)),
    )
    near = rated.select(F.col("_rated").alias("near_symbol"))
    out = with_fold.join(near, with_fold["_folded"] == near["near_symbol"], "left")
    return out.select(
        "raw_symbol", "currency_symbol", F.col("events").cast("bigint").alias("events"),
        F.col("priced_events").cast("bigint").alias("priced_events"),
        "rated_symbol", "near_symbol",
    )


# Reference SQL (DuckDB dialect) for the profiles above, over tables named
# market_events and fx_rates.  The default span is 2024-01-01 .. 2024-06-30.
RATE_COVERAGE_SQL = """
with per_day as (
  select symbol, date, count(*) as n_rows, count(rate) as n_rated,
         count_if(rate = 0) as n_zero
  from fx_rates where date is not null and symbol is not null group by all
)
select symbol, min(date) as first_date, max(date) as last_date,
  count_if(date between date '2024-01-01' and date '2024-06-30' and n_rated > 0) as days_rated,
  182 - count_if(date between date '2024-01-01' and date '2024-06-30' and n_rated > 0) as days_missing,
  count_if(date between date '2024-01-01' and date '2024-06-30' and n_rows >= 2) as days_repeated,
  cast(coalesce(sum(case when date between date '2024-01-01' and date '2024-06-30'
                         then n_zero end), 0) as bigint) as zero_rate_rows
from per_day group by symbol
"""

RATE_DUPLICATES_SQL = """
select date, symbol, count(*) as n_rows, count(distinct rate) as distinct_rates,
       min(rate) as min_rate, max(rate) as max_rate
from fx_rates where date is not null and symbol is not null
group by date, symbol having count(*) >= 2
"""

DUPLICATE_EVENT_ROWS_SQL = """
select ident, ts, project_id, count(*) as copies
from market_events
group by app, ts, event, project_id, source, ident, user_id, session_id, country,
         device_type, device_os, device_os_ver, device_browser, device_browser_ver, props, nums
having count(*) >= 2
"""

AMOUNT_QUALITY_SQL = f"""
with amounts as ({EVENT_AMOUNTS_SQL})
select project_id, count(*) as events,
  count_if(amount is null) as no_amount,
  count_if(coalesce(amount < 0, false)) as negative_amount,
  count_if(coalesce(length(regexp_extract(amount_text, '\\.([0-9]*)', 1)) > 9, false))
    as rounded_amount,
  count_if(coalesce(raw_symbol = 'MATIC' and amount is not null, false)) as matic_scaled,
  count_if(coalesce(raw_symbol <> upper(trim(raw_symbol)), false)) as off_case_symbol
from amounts group by project_id
"""
