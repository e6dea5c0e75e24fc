"""Writing typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_parquet_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a Parquet table at ``path``; no shuffle, one file per task."""
    df.write.mode(mode).parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new table at ``path`` and return the table as read back.

    Writing cuts the lineage: later actions read the files instead of
    recomputing the plan, and a lost executor only loses a read.
    """
    write_parquet_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def write_daily_rates(records: DataFrame, root: str, fetched: DataFrame | None = None) -> None:
    """Land rate records as NDJSON, one folder per requested day.

    Writes ``<root>/fetch_date=<day>/part-*.json`` with ``symbol, rate,
    date`` per line.  Only the days present in ``records`` are replaced
    (dynamic partition overwrite); other days stay as they are.  Days with
    records are committed at once, so a failed run leaves every earlier
    landing in place and a rerun after a stop neither loses nor repeats a
    day.  Rows are clustered by day first so each day is one file.

    ``fetched`` lists the requested days (``fetch_date``).  Those without any
    record are then overwritten with no lines, one by one, so that nothing of an
    earlier fetch of them stays.
    """
    (
        records.select("symbol", "rate", "date", "fetch_date")
        .repartition("fetch_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .partitionBy("fetch_date")
        .json(root)
    )
    if fetched is not None:
        days = fetched.select("fetch_date").where("fetch_date is not null").distinct()
        without = days.join(records.select("fetch_date").distinct(), "fetch_date", "left_anti")
        nothing = records.select("symbol", "rate", "date").limit(0)
        for day in without.orderBy("fetch_date").collect():
            nothing.write.mode("overwrite").json(f"{root}/fetch_date={day.fetch_date}")


def read_daily_rates(spark: SparkSession, root: str) -> DataFrame:
    """Landed rate records with their requested day: fetch_date, symbol, rate, date."""
    df = spark.read.schema("symbol string, rate double, date date, fetch_date date").json(root)
    return df.select("fetch_date", "symbol", "rate", "date")
