"""Rates job: archived service responses -> landed daily rate records.

For each requested day only the latest response counts.  Its quotes are
flattened to ``symbol, rate, date`` records, dated by the quote's own
time, and landed as NDJSON under the requested day.  A quote dated
another day stays under the requested day; :func:`stale_quotes` lists
them, since they are the usual source of repeated or missing daily rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally.sources.rate_responses import (
    audit_responses,
    latest_responses,
    rate_records,
    rates_flatten,
    rates_project,
)
from fxtally.sources.sinks import read_daily_rates, write_daily_rates


def rates_ingest(spark: SparkSession, responses: DataFrame, root: str) -> DataFrame:
    """Land the rate records of ``responses`` under ``root`` and return what landed.

    Rerunning a day replaces that day's folder only, also when the new
    response has no quotes.
    """
    write_daily_rates(rate_records(responses), root, responses)
    return read_daily_rates(spark, root)


def rates_daily_write(spark: SparkSession, responses: DataFrame, root: str) -> DataFrame:
    """Land every day from its first fetch, then rerun the days fetched again.

    The rerun lands only the refetched days, replacing those days' folders
    and leaving all others as they were, so the landing ends up holding
    each day's latest response.
    """
    first = responses.groupBy("fetch_date").agg(F.min_by("body", "fetched_at").alias("body"))
    write_daily_rates(rates_project(rates_flatten(first, ["fetch_date"]), ["fetch_date"]), root, first)
    counts = responses.groupBy("fetch_date").agg(F.count(F.lit(1)).alias("_n"))
    refetched = latest_responses(responses).join(counts.where("_n > 1"), "fetch_date", "left_semi")
    write_daily_rates(rates_project(rates_flatten(refetched, ["fetch_date"]), ["fetch_date"]), root, refetched)
    return read_daily_rates(spark, root)


def stale_quotes(responses: DataFrame) -> DataFrame:
    """Rate records whose own date differs from the requested day, with the offset in days."""
    records = rate_records(responses)
    return records.where(F.col("date") != F.col("fetch_date")).select(
        "fetch_date", "symbol", "rate", "date",
        F.datediff(F.col("date"), F.col("fetch_date")).alias("days_off"),
    )


def rate_response_audit(responses: DataFrame) -> DataFrame:
    """Audit of every archived response (see :func:`audit_responses`)."""
    return audit_responses(responses)


# Reference SQL (DuckDB dialect) over a table of archived responses named
# rate_responses: rate records of the latest response per requested day.
RATE_RECORDS_SQL = """
with latest as (
  select fetch_date, arg_max(body, fetched_at) as body from rate_responses group by fetch_date
),
quotes as (
  select fetch_date, unnest(json_extract(body, '$.rates[*]')) as q from latest
)
select fetch_date,
  coalesce(json_extract_string(q, '$.asset_id_quote'), '') as symbol,
  coalesce(cast(json_extract_string(q, '$.rate') as double), 0) as rate,
  coalesce(cast(substr(json_extract_string(q, '$.time'), 1, 10) as date), date '0001-01-01') as date
from quotes
"""

STALE_QUOTES_SQL = f"""
select fetch_date, symbol, rate, date, cast(date - fetch_date as integer) as days_off
from ({RATE_RECORDS_SQL}) r where date <> fetch_date
"""

RATE_RESPONSE_AUDIT_SQL = """
with q as (select fetch_date, fetched_at,
                  coalesce(json_extract(body, '$.rates[*]'), []) as quotes
           from rate_responses)
select fetch_date, fetched_at,
  len(quotes) as quotes,
  len(list_filter(quotes, lambda x: coalesce(json_type(x, '$.time'), 'NULL') = 'NULL'
                           or coalesce(json_type(x, '$.asset_id_quote'), 'NULL') = 'NULL'
                           or coalesce(json_type(x, '$.rate'), 'NULL') = 'NULL')) as zero_value_quotes,
  len(list_filter(quotes, lambda x: coalesce(cast(substr(json_extract_string(x, '$.time'), 1, 10) as date)
                                        <> fetch_date, false))) as stale_quotes,
  len(list_distinct(list_filter(list_transform(quotes, lambda x: json_extract_string(x, '$.asset_id_quote')),
                                lambda s: s <> ''))) as symbols,
  fetched_at < max(fetched_at) over (partition by fetch_date) as superseded
from q
"""

# The latest response of each day as saved to a file (with a final newline).
LATEST_SAVED_RESPONSES_SQL = """
select fetch_date, arg_max(body, fetched_at) || chr(10) as body
from rate_responses group by fetch_date
"""
