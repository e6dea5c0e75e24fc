"""Per-event typed view: UTC day, raw and normalized symbol, exact amount."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtally.functions.amounts import DEFAULT_SCALE_EXPONENTS, scale_amount
from fxtally.functions.dates import event_date
from fxtally.functions.json import json_value, scalar_text
from fxtally.functions.symbols import DEFAULT_SYMBOL_ALIASES, normalize_symbol

SYMBOL_FIELD = "currencySymbol"
AMOUNT_FIELD = "currencyValueDecimal"


def with_amounts(
    events: DataFrame,
    aliases: Mapping[str, str] = DEFAULT_SYMBOL_ALIASES,
    exponents: Mapping[str, int] = DEFAULT_SCALE_EXPONENTS,
) -> DataFrame:
    """Add ``date``, ``raw_symbol``, ``currency_symbol``, ``amount_text`` and ``amount``.

    Each JSON column is parsed once: the member is extracted as a VARIANT
    in one projection and turned into text in the next.  ``amount`` is the
    exact ``decimal(38,9)`` value, scaled down for symbols listed in
    ``exponents`` (tested on the raw symbol, before aliasing).  Amount text
    that is not a decimal, or does not fit, raises.
    """
    staged = events.withColumns({
        "_symbol_v": json_value(F.col("props"), SYMBOL_FIELD),
        "_amount_v": json_value(F.col("nums"), AMOUNT_FIELD),
    })
    texts = staged.withColumns({
        "date": event_date(F.col("ts")),
        "raw_symbol": scalar_text(F.col("_symbol_v"), F.col("props"), SYMBOL_FIELD),
        "amount_text": scalar_text(F.col("_amount_v"), F.col("nums"), AMOUNT_FIELD),
    }).drop("_symbol_v", "_amount_v")
    return texts.withColumns({
        "currency_symbol": normalize_symbol(F.col("raw_symbol"), aliases),
        "amount": scale_amount(F.col("amount_text"), F.col("raw_symbol"), exponents),
    })


def with_symbol(
    events: DataFrame,
    aliases: Mapping[str, str] = DEFAULT_SYMBOL_ALIASES,
) -> DataFrame:
    """Add ``date``, ``raw_symbol`` and ``currency_symbol`` only (``nums`` is not read)."""
    staged = events.withColumn("_symbol_v", json_value(F.col("props"), SYMBOL_FIELD))
    texts = staged.withColumns({
        "date": event_date(F.col("ts")),
        "raw_symbol": scalar_text(F.col("_symbol_v"), F.col("props"), SYMBOL_FIELD),
    }).drop("_symbol_v")
    return texts.withColumn("currency_symbol", normalize_symbol(F.col("raw_symbol"), aliases))


def event_amounts(events: DataFrame) -> DataFrame:
    """One row per event, repeats kept: ident, project_id, date, symbols, amount."""
    return with_amounts(events).select(
        "ident", "project_id", "date", "raw_symbol", "currency_symbol", "amount"
    )


# Reference SQL (DuckDB dialect) for the per-event view, over a table named
# market_events.  Scalars only (numbers as written), day in UTC, MATIC
# rounded once to nine places.
EVENT_AMOUNTS_SQL = """
with parsed as (
  select ident, project_id, ts,
    case when json_type(props, '$.currencySymbol') in ('OBJECT', 'ARRAY', 'NULL') then null
         when json_type(props, '$.currencySymbol') in ('UBIGINT', 'BIGINT', 'DOUBLE')
           then regexp_extract(props, '"currencySymbol"\\s*:\\s*(-?[0-9][0-9.eE+-]*)', 1)
         else json_extract_string(props, '$.currencySymbol') end as raw_symbol,
    case when json_type(nums, '$.currencyValueDecimal') in ('OBJECT', 'ARRAY', 'NULL') then null
         when json_type(nums, '$.currencyValueDecimal') in ('UBIGINT', 'BIGINT', 'DOUBLE')
           then regexp_extract(nums, '"currencyValueDecimal"\\s*:\\s*(-?[0-9][0-9.eE+-]*)', 1)
         else json_extract_string(nums, '$.currencyValueDecimal') end as amount_text
  from market_events
)
select ident, project_id,
  cast(timezone('UTC', ts) as date) as date,
  raw_symbol,
  case when raw_symbol = 'USDC.E' then 'USDCE' else raw_symbol end as currency_symbol,
  amount_text,
  case when raw_symbol = 'MATIC' then
         (sign(cast(amount_text as decimal(38,13)))
          * ((floor(abs(cast(amount_text as decimal(38,13))))::hugeint + 500000000)
             // 1000000000))::decimal(38,0) * 0.000000001
       else cast(amount_text as decimal(38,9)) end as amount
from parsed
"""

EVENT_AMOUNTS_QUERY_SQL = f"""
select ident, project_id, date, raw_symbol, currency_symbol, amount
from ({EVENT_AMOUNTS_SQL}) a
"""
