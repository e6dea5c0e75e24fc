"""Fetching daily USD exchange rates from the rates service, on executors.

A backfill is a table of requested days, spread over ``parallelism``
partitions; each task calls the service for its days through a
*transport* and returns the raw bodies.  The partition count caps the
number of concurrent requests.

Fetches are not idempotent from Spark's point of view: a retried task or
a second action would call the service again.  :func:`fetch_to_archive`
therefore writes the bodies to a table once, and everything downstream
reads that table.

A transport is any picklable callable ``transport(day) -> (status, body)``.
:class:`HttpTransport` calls the service; :class:`ArchiveTransport` reads
saved responses, one file per day, for offline replays and tests.  A
non-2xx status or a missing saved response raises: an error body must
never be landed as a day without rates.
"""

from __future__ import annotations

import datetime as dt
import os
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally.functions.dates import request_dates

# Executors receive this module's transports and task function by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSE_SCHEMA = "fetch_date date, fetched_at timestamp, body string"
# Every request, failed ones included; status and body are NULL when nothing came back.
REQUEST_SCHEMA = "fetch_date date, fetched_at timestamp, status bigint, body string"

Transport = Callable[[dt.date], "tuple[int, str]"]


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain path; other paths unchanged."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def rates_path(day: dt.date) -> str:
    """Request path for all USD-based rates of ``day``."""
    return f"exchangerate/USD?time={day.isoformat()}"


class HttpTransport:
    """GET ``<base_url>/exchangerate/USD?time=<day>`` with the key in a header.

    The key is read from the environment variable ``key_env`` on the
    executor, so it never travels in the task closure, a row or a log.
    """

    def __init__(self, base_url: str, key_header: str, key_env: str, timeout: float = 30.0):
        self.base_url = base_url.rstrip("/")
        self.key_header = key_header
        self.key_env = key_env
        self.timeout = timeout

    def __call__(self, day: dt.date) -> tuple[int, str]:
        import urllib.error
        import urllib.request

        request = urllib.request.Request(f"{self.base_url}/{rates_path(day)}")
        key = os.environ.get(self.key_env)
        if key:
            request.add_header(self.key_header, key)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return response.status, response.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, ""


class ArchiveTransport:
    """Serve saved responses ``<root>/<YYYY-MM-DD>.json`` instead of calling the service.

    Files are opened by the Python workers, so ``root`` must be a folder
    every executor can read as a local path (a shared mount).  Archives on
    other file systems are read with :func:`rates_replay` instead.
    """

    def __init__(self, root: str):
        self.root = local_path(root).rstrip("/")

    def __call__(self, day: dt.date) -> tuple[int, str]:
        path = f"{self.root}/{day.isoformat()}.json"
        if not os.path.exists(path):
            raise FileNotFoundError(f"no saved rates response for {day.isoformat()}")
        with open(path, encoding="utf-8") as fh:
            return 200, fh.read()


def _request_partition(transport: Transport) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def request(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for day in pdf["fetch_date"]:
                try:
                    status, body = transport(day)
                except OSError:  # no connection, a timeout, no saved response
                    status = body = None
                rows.append((day, dt.datetime.now(dt.timezone.utc), status, body))
            yield pd.DataFrame(rows, columns=["fetch_date", "fetched_at", "status", "body"]).astype({"status": "Int64"})

    return request


def _fetch_partition(transport: Transport) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for day in pdf["fetch_date"]:
                day = day if isinstance(day, dt.date) else pd.Timestamp(day).date()
                status, body = transport(day)
                if not 200 <= int(status) < 300:
                    raise RuntimeError(f"rates service returned {status} for {day.isoformat()}")
                fetched_at = dt.datetime.now(dt.timezone.utc)
                rows.append((day, fetched_at, body))
            yield pd.DataFrame(rows, columns=["fetch_date", "fetched_at", "body"])

    return fetch


def rates_fetch(
    spark: SparkSession, start: str, end: str, transport: Transport, parallelism: int = 8
) -> DataFrame:
    """Lazy table ``fetch_date, fetched_at, body`` with one fetch per day of [start, end].

    Each action re-issues the requests; use :func:`fetch_to_archive`.
    """
    days = spark.range(1).select(F.explode(request_dates(start, end)).alias("fetch_date"))
    return days.repartition(parallelism).mapInPandas(_fetch_partition(transport), RESPONSE_SCHEMA)


def fetch_to_archive(
    spark: SparkSession,
    start: str,
    end: str,
    transport: Transport,
    archive: str,
    parallelism: int = 8,
) -> DataFrame:
    """Fetch every day once, append the bodies to the ``archive`` table and return them."""
    rates_fetch(spark, start, end, transport, parallelism).write.mode("append").parquet(archive)
    written = spark.read.schema(RESPONSE_SCHEMA).parquet(archive)
    return written.where(
        F.col("fetch_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    )


def request_to_archive(
    spark: SparkSession, start: str, end: str, transport: Transport, archive: str, parallelism: int = 8
) -> DataFrame:
    """Request every day of [start, end] once and append the answers to ``archive``, whatever they are.

    A failed request never stops the others.  Returns all archived requests of
    these days, earlier runs included: ``fetch_date, fetched_at, status, body``.
    """
    days = spark.range(1).select(F.explode(request_dates(start, end)).alias("fetch_date"))
    requests = days.repartition(parallelism).mapInPandas(_request_partition(transport), REQUEST_SCHEMA)
    requests.write.mode("append").parquet(archive)
    wanted = F.col("fetch_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    return spark.read.schema(REQUEST_SCHEMA).parquet(archive).where(wanted)


def rates_replay(
    spark: SparkSession, root: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Saved responses ``<root>/<YYYY-MM-DD>.json`` as ``fetch_date, fetched_at, body``.

    ``fetched_at`` is the file's modification time.  With ``start`` and
    ``end``, every day of the range must have a saved, non-empty response:
    a missing day raises, as a failed fetch would.  (Spark's file sources
    skip zero-byte files, so an empty file counts as missing.)
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(root)
    name = F.regexp_extract(F.col("path"), r"([^/]+)$", 1)
    day = F.regexp_extract(name, r"^(\d{4}-\d{2}-\d{2})\.json$", 1)
    checked = F.when(
        day == "", F.raise_error(F.concat(F.lit("not a saved daily response: "), F.col("path")))
    ).otherwise(F.to_date(day, "yyyy-MM-dd"))
    saved = files.select(
        checked.alias("fetch_date"),
        F.col("modificationTime").alias("fetched_at"),
        F.col("content").cast("string").alias("body"),
    )
    if start is None or end is None:
        return saved
    wanted = spark.range(1).select(F.explode(request_dates(start, end)).alias("_day"))
    joined = wanted.join(saved, wanted["_day"] == saved["fetch_date"], "full_outer")
    missing = F.raise_error(
        F.concat(F.lit("no saved rates response for "), F.col("_day").cast("string"))
    )
    return joined.where(F.col("_day").isNotNull()).select(
        F.when(F.col("body").isNull(), missing).otherwise(F.col("_day")).alias("fetch_date"),
        "fetched_at",
        "body",
    )
