"""Reading loaded tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fxtally import schemas


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster when the source has fewer splits than cores.

    A small table, or one written as a single Parquet row group, is read by
    one task, which then does all the JSON and CSV parsing alone.  Large
    tables already arrive in many splits.  It costs a shuffle of all rows, so
    readers do this only when asked to.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without a SparkContext (Spark Connect) read as they are.
        return df
    return df.repartition(cores) if splits < cores else df


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None, parallel: bool = False
) -> DataFrame:
    """Read a Parquet table; with ``schema`` the columns are projected to it, in order.

    With ``parallel`` (for the large, parse-heavy event tables), rows are
    spread over the cluster's cores when the table arrives in fewer splits
    (see :func:`spread`).  Small tables are read as they are.
    """
    df = spark.read.parquet(path)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return spread(df) if parallel else df


def read_events(spark: SparkSession, path: str, parallel: bool = False) -> DataFrame:
    """The loaded events table, as its sixteen typed columns."""
    return read_table(spark, path, schemas.EVENTS, parallel)


def read_event_lines(spark: SparkSession, path: str, parallel: bool = False) -> DataFrame:
    """A table of landed event CSV lines: file_name, line_no, line."""
    return read_table(spark, path, parallel=parallel)


def read_rates(spark: SparkSession, path: str) -> DataFrame:
    """The loaded rates table: date, rate, symbol (small; never spread)."""
    return read_table(spark, path, schemas.RATES)
