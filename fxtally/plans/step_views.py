"""Per-step views of the volume and rates jobs over whole tables.

Each view exposes one rule of the jobs (JSON scalars, exact casts, UTC
days, symbol aliases, MATIC scaling, the rates join, quote flattening
and dating) on every row, so a data team can check or debug that rule on
its own.  They are the same functions the jobs use, not copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtally.functions.amounts import decimal_cast
from fxtally.functions.dates import event_date, quote_date
from fxtally.functions.json import json_scalar
from fxtally.functions.symbols import normalize_symbol
from fxtally.operators.amounts import AMOUNT_FIELD, SYMBOL_FIELD, EVENT_AMOUNTS_SQL, with_amounts
from fxtally.operators.aggregates import daily_currency_totals
from fxtally.operators.joins import rates_left_join, with_usd
from fxtally.sources.rate_responses import rates_flatten, rates_parse, rates_project


def json_scalars(events: DataFrame) -> DataFrame:
    """Scalar text of ``props.currencySymbol`` and ``nums.currencyValueDecimal`` per event."""
    return events.select(
        "ident",
        json_scalar(F.col("props"), SYMBOL_FIELD).alias("symbol_text"),
        json_scalar(F.col("nums"), AMOUNT_FIELD).alias("amount_text"),
    )


def decimal_amounts(events: DataFrame) -> DataFrame:
    """Amount text and its strict ``decimal(38,9)`` value, before any scaling."""
    text = json_scalar(F.col("nums"), AMOUNT_FIELD)
    return events.select("ident", text.alias("amount_text"), decimal_cast(text).alias("value"))


def event_days(events: DataFrame) -> DataFrame:
    """Event instant and its UTC calendar day."""
    return events.select("ident", "ts", event_date(F.col("ts")).alias("date"))


def normalized_symbols(events: DataFrame) -> DataFrame:
    """Raw symbol and the normalized symbol the rates join uses."""
    raw = json_scalar(F.col("props"), SYMBOL_FIELD)
    return events.select(
        "ident", raw.alias("raw_symbol"), normalize_symbol(raw).alias("currency_symbol")
    )


def scaled_amounts(events: DataFrame) -> DataFrame:
    """Raw symbol, amount text and the scaled exact amount."""
    return with_amounts(events.select("ident", "ts", "props", "nums")).select(
        "ident", "raw_symbol", "amount_text", "amount"
    )


def priced_currency_rows(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Currency totals left-joined to each matching rate row, with the USD value.

    One row per (date, project_id, currency_symbol, matched rate row); an
    unpriced group appears once with NULL rate and usd.
    """
    totals = daily_currency_totals(with_amounts(events.select("ts", "project_id", "props", "nums")))
    return with_usd(rates_left_join(totals, rates)).select(
        "date", "project_id", "currency_symbol", "num_transactions", "currency_value",
        "rate", "usd",
    )


def flattened_quotes(responses: DataFrame) -> DataFrame:
    """Every quote of every archived response, raw fields without zero values."""
    flat = rates_flatten(responses, ["fetch_date", "fetched_at"])

    def text(name):
        v = F.variant_get(F.col("quote"), f"$['{name}']", "variant")
        return F.when(F.schema_of_variant(v) != "VOID", v.cast("string"))

    return flat.select(
        "fetch_date", "fetched_at",
        text("time").alias("time"),
        text("asset_id_quote").alias("asset_id_quote"),
        text("rate").cast("double").alias("rate"),
    )


def projected_quotes(responses: DataFrame) -> DataFrame:
    """Rate records of every archived response, superseded ones included."""
    flat = rates_flatten(responses, ["fetch_date", "fetched_at"])
    return rates_project(flat, ["fetch_date", "fetched_at"])


def quote_days(responses: DataFrame) -> DataFrame:
    """Quote time text and the day written in it, for quotes that carry a time."""
    quotes = flattened_quotes(responses).where(F.col("time").isNotNull())
    return quotes.select("fetch_date", "time", quote_date(F.col("time")).alias("quote_date"))


def parsed_responses(responses: DataFrame) -> DataFrame:
    """Number of quotes decoded from each archived response body."""
    quotes = F.coalesce(rates_parse(F.col("body")), F.array().cast("array<variant>"))
    return responses.select("fetch_date", "fetched_at", F.size(quotes).cast("bigint").alias("quotes"))


# Reference SQL (DuckDB dialect) for the views above.
JSON_SCALARS_SQL = f"""
select ident, raw_symbol as symbol_text, amount_text from ({EVENT_AMOUNTS_SQL}) a
"""

DECIMAL_AMOUNTS_SQL = f"""
select ident, amount_text, cast(amount_text as decimal(38,9)) as value from ({EVENT_AMOUNTS_SQL}) a
"""

EVENT_DAYS_SQL = """
select ident, ts, cast(timezone('UTC', ts) as date) as date from market_events
"""

NORMALIZED_SYMBOLS_SQL = f"""
select ident, raw_symbol, currency_symbol from ({EVENT_AMOUNTS_SQL}) a
"""

SCALED_AMOUNTS_SQL = f"""
select ident, raw_symbol, amount_text, amount from ({EVENT_AMOUNTS_SQL}) a
"""

PRICED_CURRENCY_ROWS_SQL = f"""
with amounts as ({EVENT_AMOUNTS_SQL}),
totals as (
  select date, project_id, currency_symbol, count(*) as num_transactions,
         sum(amount) as currency_value
  from amounts group by all
)
select t.date, t.project_id, t.currency_symbol, t.num_transactions, t.currency_value, r.rate,
       cast(t.currency_value as double) / r.rate as usd
from totals t left join fx_rates r on t.date = r.date and t.currency_symbol = r.symbol
"""

RATES_LEFT_JOIN_SQL = f"""
select date, project_id, currency_symbol, num_transactions, currency_value, rate
from ({PRICED_CURRENCY_ROWS_SQL}) p
"""

_QUOTES_SQL = """
with quotes as (
  select fetch_date, fetched_at, unnest(json_extract(body, '$.rates[*]')) as q from rate_responses
)
"""

FLATTENED_QUOTES_SQL = _QUOTES_SQL + """
select fetch_date, fetched_at,
  json_extract_string(q, '$.time') as time,
  json_extract_string(q, '$.asset_id_quote') as asset_id_quote,
  cast(json_extract_string(q, '$.rate') as double) as rate
from quotes
"""

PROJECTED_QUOTES_SQL = _QUOTES_SQL + """
select fetch_date, fetched_at,
  coalesce(json_extract_string(q, '$.asset_id_quote'), '') as symbol,
  coalesce(cast(json_extract_string(q, '$.rate') as double), 0) as rate,
  coalesce(cast(substr(json_extract_string(q, '$.time'), 1, 10) as date), date '0001-01-01') as date
from quotes
"""

QUOTE_DAYS_SQL = _QUOTES_SQL + """
select fetch_date, json_extract_string(q, '$.time') as time,
  cast(substr(json_extract_string(q, '$.time'), 1, 10) as date) as quote_date
from quotes where json_extract_string(q, '$.time') is not null
"""

PARSED_RESPONSES_SQL = """
select fetch_date, fetched_at, coalesce(len(json_extract(body, '$.rates[*]')), 0) as quotes
from rate_responses
"""


def request_days(responses: DataFrame) -> DataFrame:
    """Every day from the first to the last requested day, with its request path and file.

    The span comes from a one-row aggregate and is expanded on an
    executor, so no date list passes through the driver.
    """
    span = responses.agg(F.min("fetch_date").alias("first"), F.max("fetch_date").alias("last"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("fetch_date"))
    text = F.date_format("fetch_date", "yyyy-MM-dd")
    return days.select(
        "fetch_date",
        F.concat(F.lit("exchangerate/USD?time="), text).alias("request_path"),
        F.concat(text, F.lit(".json")).alias("file_name"),
    )


REQUEST_DAYS_SQL = """
select cast(d as date) as fetch_date,
  'exchangerate/USD?time=' || strftime(d, '%Y-%m-%d') as request_path,
  strftime(d, '%Y-%m-%d') || '.json' as file_name
from (select unnest(generate_series(min(fetch_date)::timestamp, max(fetch_date)::timestamp,
                                    interval 1 day)) as d from rate_responses)
"""
