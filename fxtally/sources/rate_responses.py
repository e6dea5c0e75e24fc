"""Rates-service responses: decoding, flattening and projecting quotes.

A response body is one JSON document ``{"rates": [{time, asset_id_quote,
rate}, ...]}`` for one requested day.  Each quote becomes a rate record
``symbol, rate, date``:

* ``symbol`` is ``asset_id_quote``, or ``''`` when missing or null;
* ``rate`` is the number as double, or ``0`` when missing or null;
* ``date`` is the day written in the quote's RFC 3339 time, in its own
  offset, or ``0001-01-01`` when missing or null.

Unknown fields are ignored.  A body that is not JSON, a non-numeric rate
or an invalid time raises.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxtally.functions.dates import quote_date, try_quote_date
from fxtally.functions.json import is_valid_json, parse_document

ZERO_DATE = dt.date(1, 1, 1)
_NUMBER_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def _member(doc: Column, field: str) -> Column:
    return F.variant_get(doc, f"$['{field}']", "variant")


def _present(value: Column) -> Column:
    """True for a member that is present and not JSON null."""
    return value.isNotNull() & (F.schema_of_variant(value) != "VOID")


def rates_parse(body: Column) -> Column:
    """Array of quote VARIANTs in a response body; NULL when ``rates`` is missing.

    Raises when the body is not exactly one JSON document: an empty body,
    trailing text and a second document all fail.
    """
    doc = parse_document(body, "rates response")
    return F.variant_get(doc, "$.rates", "array<variant>")


def try_quote_fields(quote: Column) -> dict[str, Column]:
    """``symbol``, ``rate`` and ``date`` of one quote VARIANT, with zero values.

    A rate that isn't a number, or a time that isn't RFC 3339, gives NULL.
    """
    time_v, sym_v, rate_v = (_member(quote, f) for f in ("time", "asset_id_quote", "rate"))
    is_number = F.schema_of_variant(rate_v).rlike(_NUMBER_KINDS)
    return {
        "symbol": F.when(_present(sym_v), sym_v.cast("string")).otherwise(F.lit("")),
        "rate": F.when(~_present(rate_v), F.lit(0.0)).when(is_number, rate_v.cast("double")),
        "date": F.when(_present(time_v), try_quote_date(time_v.cast("string"))).otherwise(F.lit(ZERO_DATE.isoformat()).cast("date")),
    }


def has_all_fields(quote: Column) -> Column:
    """True for a quote whose time, symbol and rate are all there."""
    present = [F.coalesce(_present(_member(quote, f)), F.lit(False)) for f in ("time", "asset_id_quote", "rate")]
    return present[0] & present[1] & present[2]


def quote_fields(quote: Column) -> dict[str, Column]:
    """As :func:`try_quote_fields`, but raises on an unreadable rate or time."""
    fields = try_quote_fields(quote)
    for name, member, message in (("rate", "rate", "non-numeric quote rate: "), ("date", "time", "invalid RFC 3339 quote time: ")):
        fields[name] = F.coalesce(fields[name], F.raise_error(F.concat(F.lit(message), _member(quote, member).cast("string"))))
    return fields


def try_response_records(body: Column) -> Column:
    """Array of all rate records in a response body; NULL when any part of it is unreadable.

    Accepts exactly the bodies that :func:`rates_parse` and :func:`quote_fields`
    accept.  A body without quotes gives an empty array.
    """
    doc = F.when(is_valid_json(body), F.try_parse_json(body))
    without = doc.isNotNull() & ~F.coalesce(_present(F.try_variant_get(doc, "$.rates", "variant")), F.lit(False))
    quotes = F.when(without, F.array().cast("array<variant>")).otherwise(F.try_variant_get(doc, "$.rates", "array<variant>"))
    records = F.transform(quotes, lambda quote: F.struct(*[c.alias(n) for n, c in try_quote_fields(quote).items()]))
    return F.when(~F.exists(records, lambda r: r["rate"].isNull() | r["date"].isNull()), records)


def rates_flatten(responses: DataFrame, keep: list[str]) -> DataFrame:
    """One row per quote (``quote`` VARIANT); an empty or missing array gives none."""
    return responses.select(*keep, F.explode(rates_parse(F.col("body"))).alias("quote"))


def rates_project(quotes: DataFrame, keep: list[str]) -> DataFrame:
    """Rate records ``symbol, rate, date`` from flattened quotes."""
    fields = quote_fields(F.col("quote"))
    return quotes.select(*keep, *[c.alias(n) for n, c in fields.items()])


def latest_responses(responses: DataFrame) -> DataFrame:
    """Only the latest response per ``fetch_date``; earlier fetches are superseded."""
    return responses.groupBy("fetch_date").agg(
        F.max_by("body", "fetched_at").alias("body"),
        F.max("fetched_at").alias("fetched_at"),
    )


def rate_records(responses: DataFrame) -> DataFrame:
    """Rate records of the latest response per requested day: fetch_date, symbol, rate, date."""
    flat = rates_flatten(latest_responses(responses), ["fetch_date"])
    return rates_project(flat, ["fetch_date"])


def audit_responses(responses: DataFrame) -> DataFrame:
    """Per archived response: quotes, zero-value and stale quotes, symbols, superseded.

    Quotes are counted with array functions inside each response, so no
    response is exploded or shuffled; only the small per-day maximum of
    ``fetched_at`` is aggregated and joined back.
    """
    quotes = F.coalesce(rates_parse(F.col("body")), F.array().cast("array<variant>"))

    def field(q, name):
        return F.variant_get(q, f"$['{name}']", "variant")

    def missing(v):
        return v.isNull() | (F.schema_of_variant(v) == "VOID")

    def is_zero_value(q):
        return missing(field(q, "time")) | missing(field(q, "asset_id_quote")) \
            | missing(field(q, "rate"))

    def is_stale(q):
        t = F.when(~missing(field(q, "time")), field(q, "time").cast("string"))
        return F.coalesce(quote_date(t) != F.col("fetch_date"), F.lit(False))

    def symbol_of(q):
        return F.when(~missing(field(q, "asset_id_quote")), field(q, "asset_id_quote").cast("string"))

    symbols = F.filter(F.transform(quotes, symbol_of), lambda s: s.isNotNull() & (s != ""))
    audited = responses.select(
        "fetch_date", "fetched_at",
        F.size(quotes).cast("bigint").alias("quotes"),
        F.size(F.filter(quotes, is_zero_value)).cast("bigint").alias("zero_value_quotes"),
        F.size(F.filter(quotes, is_stale)).cast("bigint").alias("stale_quotes"),
        F.size(F.array_distinct(symbols)).cast("bigint").alias("symbols"),
    )
    latest = responses.groupBy(F.col("fetch_date").alias("_f")).agg(
        F.max("fetched_at").alias("_latest")
    )
    joined = audited.join(latest, audited["fetch_date"] == latest["_f"], "left")
    return joined.select(
        "fetch_date", "fetched_at", "quotes", "zero_value_quotes", "stale_quotes", "symbols",
        F.coalesce(F.col("_latest") > F.col("fetched_at"), F.lit(False)).alias("superseded"),
    )
