"""Incremental maintenance: scheduled day-by-day refresh and the streaming job."""

from __future__ import annotations

import math
import threading

import pytest
from pyspark.sql import functions as F
from fxtally.plans.landing import events_csv_scan
from fxtally.plans.refresh import daily_volume_refresh
from fxtally.plans.volume import daily_project_volume
from tests.fixtures import GOLDEN_EVENT_LINES, HEADER
from tests.helpers import golden_rates, lines_frame


def as_dict(df):
    return {(r.date, r.project_id): (r.num_transactions, r.total_volume_usd) for r in df.collect()}


def as_pairs(lines):
    """Day and project of every event in the lines."""
    return events_csv_scan(lines).select(F.to_date("ts").alias("date"), "project_id").distinct().collect()


def assert_same(got, want):
    assert got.keys() == want.keys()
    for key, (n, usd) in want.items():
        assert got[key][0] == n, key
        assert (got[key][1] is None) == (usd is None), key
        if usd is not None:
            assert math.isclose(got[key][1], usd, rel_tol=1e-9, abs_tol=1e-9), key


def split_days(spark):
    # The golden lines landed over three days; the third day brings late rows.
    return lines_frame(spark, {
        "raw/events/2024-04-15/a.csv": [HEADER, *GOLDEN_EVENT_LINES[:4]],
        "raw/events/2024-04-16/b.csv": [HEADER, *GOLDEN_EVENT_LINES[4:10]],
        "raw/events/2024-04-17/c.csv": [HEADER, *GOLDEN_EVENT_LINES[10:]],
        "raw/events/2024-04-17/d.csv": [HEADER, GOLDEN_EVENT_LINES[0]],
    })


def test_refresh_equals_batch_and_reruns_are_idempotent(spark, scratch):
    lines, rates = split_days(spark), golden_rates(spark)
    want = as_dict(daily_project_volume(events_csv_scan(lines), rates))
    assert_same(as_dict(daily_volume_refresh(spark, lines, rates, scratch)), want)
    # Rerunning over the same files counts nothing twice.
    assert_same(as_dict(daily_volume_refresh(spark, lines, rates, scratch)), want)


def test_refresh_remerges_a_day_that_gained_a_file(spark, scratch):
    rates = golden_rates(spark)
    first = lines_frame(spark, {
        "raw/events/2024-04-15/a.csv": [HEADER, *GOLDEN_EVENT_LINES[:4]],
        "raw/events/2024-04-16/b.csv": [HEADER, *GOLDEN_EVENT_LINES[4:10]],
    })
    daily_volume_refresh(spark, first, rates, scratch)
    later = split_days(spark)
    want = as_dict(daily_project_volume(events_csv_scan(later), rates))
    assert_same(as_dict(daily_volume_refresh(spark, later, rates, scratch)), want)


def test_refresh_takes_a_days_second_file_alone(spark, scratch):
    rates = golden_rates(spark)
    a = {"raw/events/2024-04-15/a.csv": [HEADER, *GOLDEN_EVENT_LINES[:4]]}
    b = {"raw/events/2024-04-15/b.csv": [HEADER, *GOLDEN_EVENT_LINES[4:]]}
    want = as_dict(daily_project_volume(events_csv_scan(lines_frame(spark, {**a, **b})), rates))
    daily_volume_refresh(spark, lines_frame(spark, a), rates, scratch)
    assert_same(as_dict(daily_volume_refresh(spark, lines_frame(spark, b), rates, scratch)), want)


def test_refresh_leaves_untouched_rows_at_their_old_rates(spark, scratch):
    rates = golden_rates(spark)
    before = as_dict(daily_volume_refresh(spark, lines_frame(spark, {
        "raw/events/2024-04-16/a.csv": [HEADER, *GOLDEN_EVENT_LINES]}), rates, scratch))
    touched = lines_frame(spark, {"raw/events/2024-04-17/b.csv": [HEADER, GOLDEN_EVENT_LINES[0]]})
    pairs = {(r.date, r.project_id) for r in as_pairs(touched)}
    revised = rates.withColumn("rate", F.col("rate") * 2)
    after = as_dict(daily_volume_refresh(spark, touched, revised, scratch))
    assert pairs and after.keys() == before.keys()
    assert_same({k: v for k, v in after.items() if k not in pairs}, {k: v for k, v in before.items() if k not in pairs})
    assert all(after[k] != before[k] for k in pairs)
