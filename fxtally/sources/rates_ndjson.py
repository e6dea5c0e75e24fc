"""Landed rates NDJSON: strict parsing by field name into ``date, rate, symbol``.

Each line is a JSON object.  ``date`` must be ``YYYY-MM-DD`` text,
``rate`` a JSON number and ``symbol`` text; a missing or null field gives
NULL and unknown fields are ignored.  Anything else fails the job, so a
quoted rate such as ``"1.5"`` is rejected rather than silently converted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally.functions.json import parse_document

_NUMBER_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"


def _member(doc: Column, field: str) -> Column:
    return F.variant_get(doc, f"$['{field}']", "variant")


def _kind(value: Column) -> Column:
    """Variant type name, NULL for a missing member and for JSON null."""
    kind = F.schema_of_variant(value)
    return F.when(kind != "VOID", kind)


def _fail(message: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.coalesce(value, F.lit("NULL"))))


def rate_record(line: Column) -> Column:
    """Struct ``<date, rate, symbol>`` from one NDJSON line, raising on malformed input."""
    doc = parse_document(line, "rate line")
    date_v, rate_v, symbol_v = (_member(doc, f) for f in ("date", "rate", "symbol"))
    date_k, rate_k, symbol_k = (_kind(v) for v in (date_v, rate_v, symbol_v))
    date_text = date_v.cast("string")
    date = (
        F.when(date_k.isNull(), F.lit(None).cast("date"))
        .when((date_k == "STRING") & date_text.rlike(_DATE_TEXT)
              & F.try_to_date(date_text, "yyyy-MM-dd").isNotNull(),
              F.to_date(date_text, "yyyy-MM-dd"))
        .otherwise(_fail("rate line has a bad date: ", line))
    )
    rate = (
        F.when(rate_k.isNull(), F.lit(None).cast("double"))
        .when(rate_k.rlike(_NUMBER_KINDS), rate_v.cast("double"))
        .otherwise(_fail("rate line has a non-numeric rate: ", line))
    )
    symbol = (
        F.when(symbol_k.isNull(), F.lit(None).cast("string"))
        .when(symbol_k == "STRING", symbol_v.cast("string"))
        .otherwise(_fail("rate line has a non-text symbol: ", line))
    )
    is_object = F.schema_of_variant(doc).startswith("OBJECT")
    return F.when(is_object, F.struct(date.alias("date"), rate.alias("rate"), symbol.alias("symbol"))) \
        .otherwise(_fail("rate line is not a JSON object: ", line))


def parse_rate_lines(lines: DataFrame) -> DataFrame:
    """Strict scan of a table of landed lines ``(file_name, line_no, line)``.

    One row per line, repeats included: ``file_name, line_no, date, rate, symbol``.
    """
    return lines.select(
        "file_name", "line_no", rate_record(F.col("line")).alias("_r")
    ).select("file_name", "line_no", "_r.date", "_r.rate", "_r.symbol")


def read_rates_ndjson(spark: SparkSession, root: str) -> DataFrame:
    """Strictly read every ``*.json`` file under ``root``, in both landing layouts.

    Finds flat ``<root>/<day>.json`` files and per-day
    ``<root>/fetch_date=<day>/part-*.json`` folders alike (recursive
    lookup, so the folder name is not turned into a column).  Returns
    ``date, rate, symbol``; lines keep their own date.  A blank line fails.
    """
    text = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .text(root)
    )
    return text.select(rate_record(F.col("value")).alias("_r")).select("_r.date", "_r.rate", "_r.symbol")


# Reference SQL (DuckDB dialect) over a table of landed lines named rate_files.
RATES_NDJSON_SCAN_SQL = """
select file_name, line_no,
  cast(json_extract_string(line, '$.date') as date) as date,
  cast(json_extract_string(line, '$.rate') as double) as rate,
  json_extract_string(line, '$.symbol') as symbol
from rate_files
"""
