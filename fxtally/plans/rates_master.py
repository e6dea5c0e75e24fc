"""One exchange rate per day and symbol, merged from all answers of the rates service."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally.sources.rate_responses import has_all_fields, try_quote_fields, try_response_records

MASTER_SCHEMA = "symbol string, rate double, fetch_date date, fetched_at timestamp, backfilled boolean, place int, date date"


def answered_quotes(requests: DataFrame, backfilled: bool) -> DataFrame:
    """Complete quotes of all successful requests, with what decides between them.

    ``requests`` has ``fetch_date, fetched_at, status, body``.  A quote without a
    time, symbol or rate is left out; a rate of 0 stays.
    """
    good = F.col("status").between(200, 299) & try_response_records(F.col("body")).isNotNull()
    quotes = F.try_variant_get(F.try_parse_json("body"), "$.rates", "array<variant>")
    placed = requests.where(good).select("fetch_date", "fetched_at", F.posexplode(quotes).alias("place", "quote"))
    fields = [c.alias(n) for n, c in try_quote_fields(F.col("quote")).items()]
    complete = placed.where(has_all_fields(F.col("quote"))).select("fetch_date", "fetched_at", "place", F.lit(backfilled).alias("backfilled"), *fields)
    return complete.where("symbol != ''").select(*[c.split()[0] for c in MASTER_SCHEMA.split(", ")])


def merge_rates(spark: SparkSession, quotes: DataFrame, path: str) -> DataFrame:
    """Merge quotes into the rates stored at ``path`` and return all of them.

    Of several quotes for a day and symbol, one fetched for its own day wins,
    then the latest answer, then the latest requested day, then a backfill,
    then the last in its answer.  So the order of merges doesn't matter, and
    merging an answer again changes nothing.  Only the quotes' days are rewritten.
    """
    try:
        stored = spark.read.schema(MASTER_SCHEMA).parquet(path)
        quotes = quotes.unionByName(stored.join(quotes.select("date").distinct(), "date", "left_semi"))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
    winner = F.max(F.struct((F.col("fetch_date") == F.col("date")).alias("own_day"), "fetched_at", "fetch_date", "backfilled", "place", "rate")).alias("best")
    merged = quotes.groupBy("date", "symbol").agg(winner).select("symbol", "best.rate", "best.fetch_date", "best.fetched_at", "best.backfilled", "best.place", "date")
    merged.repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)
    return spark.read.schema(MASTER_SCHEMA).parquet(path)


def rates_master_merge(spark: SparkSession, responses: DataFrame, requests: DataFrame, path: str) -> DataFrame:
    """Merge the daily job's answers, then those of a backfill, into one rate per day and symbol."""
    merge_rates(spark, answered_quotes(responses.withColumn("status", F.lit(200)), False), path)
    merged = merge_rates(spark, answered_quotes(requests, True), path)
    return merged.select("date", "symbol", "rate", "fetch_date", "fetched_at")
