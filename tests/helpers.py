"""Builders for small test DataFrames and files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fxtally.sources.events_csv import parse_event_lines
from fxtally.sources.rates_ndjson import parse_rate_lines
from tests.fixtures import GOLDEN_EVENT_LINES, GOLDEN_RATE_LINES, HEADER


def lines_frame(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    data = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(data, "file_name string, line_no bigint, line string")


def event_lines(spark: SparkSession, lines=None, day="2024-04-16") -> DataFrame:
    lines = GOLDEN_EVENT_LINES if lines is None else lines
    return lines_frame(spark, {f"raw/events/{day}/events-00.csv": [HEADER, *lines]})


def golden_events(spark: SparkSession, lines=None) -> DataFrame:
    return parse_event_lines(event_lines(spark, lines)).drop("file_name", "line_no")


def golden_rates(spark: SparkSession, lines=None) -> DataFrame:
    lines = GOLDEN_RATE_LINES if lines is None else lines
    parsed = parse_rate_lines(lines_frame(spark, {"raw/exchange-rates/2024-04-16.json": lines}))
    return parsed.select("date", "rate", "symbol")


def write_files(root: str, files: dict[str, list[str]]) -> None:
    for name, lines in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in lines))


def spark_errors() -> tuple[type[BaseException], ...]:
    """Exception types a failed Spark job raises in Python."""
    from py4j.protocol import Py4JJavaError
    from pyspark.errors import PySparkException

    return (PySparkException, Py4JJavaError)


SPARK_ERRORS = spark_errors()
