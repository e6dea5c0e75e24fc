"""Catalog tables of the warehouse job: create, load once, write the result.

The job is one-shot.  Creating the namespace or a table that already
exists fails, and a load requires an empty target table, so a second run
against the same tables fails instead of double counting.  The emptiness
check and the insert are two steps, so assume a single writer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fxtally import schemas

EVENTS_TABLE = "events"
RATES_TABLE = "rates"
RESULT_TABLE = "daily_volume"
REJECTED_TABLE = "rejected_event_lines"

TABLE_SCHEMAS = {
    EVENTS_TABLE: schemas.EVENTS,
    RATES_TABLE: schemas.RATES,
    RESULT_TABLE: schemas.RESULT,
}


def one_month_later(moment: dt.datetime) -> dt.datetime:
    """Same day and time next month; a day past the month's end rolls over.

    2024-01-31 becomes 2024-03-02 (February has 29 days), unlike
    ``add_months``, which would clamp to February 29.
    """
    year, month = (moment.year + 1, 1) if moment.month == 12 else (moment.year, moment.month + 1)
    first = moment.replace(year=year, month=month, day=1)
    return first + dt.timedelta(days=moment.day - 1)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the namespace; fails when it already exists."""
    spark.sql(f"CREATE DATABASE {_quote(database)} LOCATION '{location}'")


def create_table(
    spark: SparkSession,
    database: str,
    table: str,
    schema: StructType,
    location: str,
    now: dt.datetime | None = None,
) -> str:
    """Create an empty Parquet table stamped to expire one month from ``now``.

    Fails when the table exists.  Returns the qualified table name.  The
    expiry is metadata (``expires_at``); nothing deletes the table.
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    expires = one_month_later(now).isoformat(sep=" ", timespec="seconds")
    name = f"{_quote(database)}.{_quote(table)}"
    spark.sql(
        f"CREATE TABLE {name} ({schemas.ddl(schema)}) USING parquet "
        f"LOCATION '{location}' TBLPROPERTIES ('expires_at' = '{expires}')"
    )
    return name


def create_tables(
    spark: SparkSession, database: str, location: str, now: dt.datetime | None = None, names: dict[str, str] | None = None
) -> dict[str, str]:
    """Create the namespace and the events, rates and result tables under ``location``.

    ``names`` gives tables other names than their usual ones.  Returns the
    qualified names by the usual ones.
    """
    names = {table: table for table in TABLE_SCHEMAS} | (names or {})
    if len(set(names.values())) != len(TABLE_SCHEMAS):
        raise ValueError(f"tables need different names, each for one of {list(TABLE_SCHEMAS)}: {names}")
    create_database(spark, database, location)
    return {
        table: create_table(spark, database, names[table], schema, f"{location}/{names[table]}", now)
        for table, schema in TABLE_SCHEMAS.items()
    }


def load_if_empty(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Insert ``rows`` into ``table`` by column name, failing when the table has rows.

    The insert is one job: if any row fails (a malformed line, say), the
    job aborts and the table stays empty.
    """
    target = spark.table(table)
    if not target.isEmpty():
        raise RuntimeError(f"table {table} is not empty; loads require an empty table")
    rows.select(*target.columns).write.insertInto(table)


def materialize_result(spark: SparkSession, table: str, result: DataFrame) -> None:
    """Write the result in the table's column order, with the same empty-table guard."""
    load_if_empty(spark, table, result)


def load_events_table(
    spark: SparkSession, events: DataFrame, database: str, location: str
) -> DataFrame:
    """Create the namespace and an empty events table, load ``events`` once, return the table."""
    create_database(spark, database, location)
    name = create_table(spark, database, EVENTS_TABLE, schemas.EVENTS, f"{location}/{EVENTS_TABLE}")
    load_if_empty(spark, name, events)
    return spark.table(name)


def write_result_table(
    spark: SparkSession, result: DataFrame, database: str, location: str
) -> DataFrame:
    """Create the namespace and the result table, write ``result`` once, return the table."""
    create_database(spark, database, location)
    name = create_table(spark, database, RESULT_TABLE, schemas.RESULT, f"{location}/{RESULT_TABLE}")
    materialize_result(spark, name, result)
    return spark.table(name)
