"""Warehouse job: landed files -> typed tables -> daily project volume table.

Steps, in order, each failing the job on error and leaving what was
created so far:

1. create the namespace and the events, rates and result tables;
2. strictly load every landed event CSV file into the events table;
3. strictly load every landed rates NDJSON file into the rates table;
4. compute daily project volume from the two tables and write it to the
   result table.

Loading writes all sixteen event columns before any aggregation, so a
malformed cell in a column the volume never reads still fails the load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally import schemas
from fxtally.operators.ordering import order_result
from fxtally.plans.rates import rates_ingest
from fxtally.plans.volume import daily_project_volume
from fxtally.sources.events_csv import parse_event_lines, read_events_csv, split_event_lines
from fxtally.sources.rates_ndjson import read_rates_ndjson
from fxtally.sources.tables import (
    EVENTS_TABLE,
    RATES_TABLE,
    REJECTED_TABLE,
    RESULT_TABLE,
    create_database,
    create_table,
    create_tables,
    load_if_empty,
    materialize_result,
)


def load_and_aggregate(
    spark: SparkSession,
    events_root: str,
    rates_root: str,
    database: str,
    location: str,
    now: dt.datetime | None = None,
    names: dict[str, str] | None = None,
) -> DataFrame:
    """Run the warehouse job over landed files and return the result table, ordered by date, project.

    ``names`` may rename the tables ``events``, ``rates`` and ``daily_volume``.
    """
    events, rates = read_events_csv(spark, events_root), read_rates_ndjson(spark, rates_root)
    return fill_result_table(spark, events, rates, database, location, now, names)


def fill_result_table(
    spark: SparkSession,
    events: DataFrame,
    rates: DataFrame,
    database: str,
    location: str,
    now: dt.datetime | None = None,
    names: dict[str, str] | None = None,
) -> DataFrame:
    """Load typed events and rates into new tables, and the volume over them into a third; return that."""
    tables = create_tables(spark, database, location, now, names)
    load_if_empty(spark, tables[EVENTS_TABLE], events)
    load_if_empty(spark, tables[RATES_TABLE], rates)
    result = daily_project_volume(
        spark.table(tables[EVENTS_TABLE]), spark.table(tables[RATES_TABLE]), ordered=False
    )
    materialize_result(spark, tables[RESULT_TABLE], result)
    return order_result(spark.table(tables[RESULT_TABLE]))


def rates_to_result_run(
    spark: SparkSession,
    responses: DataFrame,
    event_lines: DataFrame,
    database: str,
    location: str,
    names: dict[str, str] | None = None,
) -> DataFrame:
    """Run the rates job, then the warehouse job on what it landed; return the result table.

    ``responses`` are archived answers of the rates service and ``event_lines``
    the lines of landed event files.  Rates are landed under ``location``.
    """
    landing = f"{location}/raw/exchange-rates"
    rates_ingest(spark, responses, landing)
    events = parse_event_lines(event_lines).drop("file_name", "line_no")
    return fill_result_table(spark, events, read_rates_ndjson(spark, landing), database, location, names=names)


def tolerant_event_load(spark: SparkSession, lines: DataFrame, database: str, location: str) -> DataFrame:
    """Load landed event lines although some are malformed, and say how each was loaded.

    Good lines fill the new table ``events`` and bad ones, unchanged, the new
    table ``rejected_event_lines`` with the column at fault.  Lines are parsed and
    written once, in one job that keeps both kinds in folders of their own, so
    either all lines are in one of the two tables or none is.  Returns
    ``file_name, line_no, loaded, bad_column`` for every data line.
    """
    root = f"{location}/{EVENTS_TABLE}"
    good = F.col("bad_column").isNull()
    parsed = split_event_lines(lines.select("file_name", "line_no", "line").where("line_no != 1"))
    kept = parsed.withColumn("line", F.when(~good, F.col("line"))).withColumn("loaded", good)
    kept.write.partitionBy("loaded").parquet(root)
    create_database(spark, database, location)
    create_table(spark, database, EVENTS_TABLE, schemas.EVENTS, f"{root}/loaded=true")
    create_table(spark, database, REJECTED_TABLE, schemas.REJECTED_LINES, f"{root}/loaded=false")
    written = spark.read.schema("file_name string, line_no bigint, bad_column string, loaded boolean").parquet(root)
    return written.select("file_name", "line_no", "loaded", "bad_column")
