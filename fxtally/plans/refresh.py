"""Scheduled refresh: merge each landing day's event files into the result table.

Landing days are merged one at a time, in day order.  A run parses its
day's files strictly (any malformed line fails the run before anything
is written), then merges them through :class:`VolumeStore`, which
rewrites only the event days the files touch.  Parsing needs no earlier
run, so the next days are parsed while one is merged.  Days whose files are all
recorded as merged are skipped, so rerunning or restarting the refresh
never counts a file twice; a day that gained files is re-merged whole,
replacing its earlier contribution.
"""

from __future__ import annotations

from collections import deque
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally.plans.volume_store import UnitTotals, VolumeStore
from fxtally.sources.events_csv import landing_day, parse_event_lines

UNDATED_UNIT = "undated"

# Landing days parsed at a time; their totals are kept until their turn to merge.
DAYS_AHEAD = 4


STAGED_SCHEMA = "line_no bigint, line string, landing_day date, file_name string"


def stage_by_landing_day(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Write the lines partitioned by landing day, so each run reads only its own day.

    Each file has a folder of its own: a file staged again is replaced, and
    all others are kept, those of the same day included.  Returns the staged
    table.
    """
    (
        lines.select("file_name", "line_no", "line")
        .withColumn("landing_day", landing_day(F.col("file_name")))
        .repartition("landing_day", "file_name")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("landing_day", "file_name")
        .parquet(path)
    )
    return spark.read.schema(STAGED_SCHEMA).parquet(path)


def pending_days(staged: DataFrame, store: VolumeStore) -> list:
    """Landing days with at least one file not yet merged, in order (NULL last).

    One job compares every staged file with the ledger; only the distinct
    pending days reach the driver, one value per day.
    """
    unit = F.coalesce(F.col("landing_day").cast("string"), F.lit(UNDATED_UNIT))
    files = staged.select("file_name", unit.alias("unit"), "landing_day").distinct()
    merged = store.merged_units()
    pending = files.join(merged, ["file_name", "unit"], "left_anti").select("landing_day").distinct()
    return [r.landing_day for r in pending.orderBy(F.col("landing_day").asc_nulls_last()).collect()]


def read_day(store: VolumeStore, day_lines: DataFrame, unit: str) -> UnitTotals:
    """Parse one landing day's lines strictly into their currency totals."""
    return store.unit_totals(parse_event_lines(day_lines.drop("landing_day")), unit)


def refresh_day(store: VolumeStore, day_lines: DataFrame, totals: UnitTotals) -> None:
    """Merge one landing day as one unit, replacing its earlier contribution."""
    store.merge_totals(totals, files=day_lines.select("file_name"))


def daily_volume_refresh(
    spark: SparkSession, lines: DataFrame, rates: DataFrame, root: str
) -> DataFrame:
    """Merge every landing day of ``lines`` in order and return the maintained table.

    Days whose files are all in the ledger are skipped; a day with a new
    file is merged again whole.
    """
    store = VolumeStore(spark, root, rates)
    staged = stage_by_landing_day(spark, lines, f"{root.rstrip('/')}/staged")
    runs = []
    for day in pending_days(staged, store):
        of_day = F.col("landing_day").eqNullSafe(F.lit(day))
        runs.append((staged.where(of_day), UNDATED_UNIT if day is None else day.isoformat()))
    ahead: deque[Future[UnitTotals]] = deque()
    with ThreadPoolExecutor(DAYS_AHEAD) as pool:
        try:
            for n, (day_lines, _) in enumerate(runs):
                for later in runs[n + len(ahead) : n + DAYS_AHEAD]:
                    ahead.append(pool.submit(inheritable_thread_target(spark)(read_day), store, *later))
                # A malformed line fails its own day's run, after all earlier days are merged.
                refresh_day(store, day_lines, ahead.popleft().result())
        finally:
            for left in ahead:
                if not left.cancel() and left.exception() is None:
                    left.result().totals.unpersist()
    return store.result()
