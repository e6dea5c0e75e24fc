"""Hand-computed results of the daily project volume rules."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fxtally.plans.volume import daily_project_volume
from tests.fixtures import D15, GOLDEN_EVENT_LINES, GOLDEN_RATE_LINES, GOLDEN_RESULT
from tests.helpers import SPARK_ERRORS, golden_events, golden_rates


def assert_result(actual, expected):
    assert len(actual) == len(expected)
    for got, want in zip(actual, expected):
        assert got[:3] == want[:3]
        if want[3] is None:
            assert got[3] is None
        else:
            assert math.isclose(got[3], want[3], rel_tol=0, abs_tol=1e-12), (got, want)


def test_golden_result_in_order(spark):
    result = daily_project_volume(golden_events(spark), golden_rates(spark))
    assert_result([tuple(r) for r in result.collect()], GOLDEN_RESULT)


def test_result_does_not_depend_on_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        result = daily_project_volume(golden_events(spark), golden_rates(spark))
        assert_result([tuple(r) for r in result.collect()], GOLDEN_RESULT)
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_repeated_rate_inflates_count_and_volume(spark):
    rates = golden_rates(spark, [GOLDEN_RATE_LINES[0], *GOLDEN_RATE_LINES])
    result = daily_project_volume(golden_events(spark), rates)
    row = result.where((F.col("date") == D15) & (F.col("project_id") == 1)).first()
    assert row.num_transactions == 8
    assert math.isclose(row.total_volume_usd, 12.0, abs_tol=1e-12)


def test_doubling_rates_halves_volume(spark):
    rates = golden_rates(spark).withColumn("rate", F.col("rate") * 2)
    halved = daily_project_volume(golden_events(spark), rates).collect()
    for got, want in zip(halved, GOLDEN_RESULT):
        assert got.num_transactions == want[2]
        if want[3] is not None:
            assert math.isclose(got.total_volume_usd, want[3] / 2, abs_tol=1e-12)


def test_matched_zero_rate_fails(spark):
    zero = GOLDEN_RATE_LINES[0].replace('"rate":20', '"rate":0')
    rates = golden_rates(spark, [zero, *GOLDEN_RATE_LINES[1:]])
    with pytest.raises(SPARK_ERRORS, match="division by zero"):
        daily_project_volume(golden_events(spark), rates).collect()


def test_no_rates_keeps_groups_with_null_volume(spark):
    rates = golden_rates(spark).limit(0)
    result = daily_project_volume(golden_events(spark), rates).collect()
    assert [(r.date, r.project_id, r.num_transactions) for r in result] == [
        g[:3] for g in GOLDEN_RESULT
    ]
    assert all(r.total_volume_usd is None for r in result)


def test_no_events_no_rows(spark):
    assert daily_project_volume(golden_events(spark).limit(0), golden_rates(spark)).count() == 0


def test_non_decimal_amount_fails(spark):
    bad = GOLDEN_EVENT_LINES[0].replace('""10.5""', '""abc""')
    events = golden_events(spark, [bad, *GOLDEN_EVENT_LINES[1:]])
    with pytest.raises(SPARK_ERRORS, match="invalid amount"):
        daily_project_volume(events, golden_rates(spark)).collect()


def test_amount_overflowing_decimal_fails(spark):
    bad = GOLDEN_EVENT_LINES[0].replace('""10.5""', '""1e29""')
    events = golden_events(spark, [bad])
    with pytest.raises(SPARK_ERRORS, match="invalid amount"):
        daily_project_volume(events, golden_rates(spark)).collect()


def test_counts_sum_to_events_with_unique_rates(spark, data_dir):
    from fxtally.sources.parquet import read_events, read_rates

    events = read_events(spark, f"{data_dir}/sf0.001/market_events.parquet")
    rates = read_rates(spark, f"{data_dir}/sf0.001/fx_rates.parquet").dropDuplicates(["date", "symbol"])
    total = daily_project_volume(events, rates).agg(F.sum("num_transactions")).first()[0]
    assert total == events.count()


def test_totals_do_not_depend_on_partitioning(spark, data_dir):
    from fxtally.sources.parquet import read_events, read_rates

    events = read_events(spark, f"{data_dir}/sf0.01/market_events.parquet")
    rates = read_rates(spark, f"{data_dir}/sf0.01/fx_rates.parquet")
    one = daily_project_volume(events.coalesce(1), rates).collect()
    many = daily_project_volume(events.repartition(13, "ident"), rates).collect()
    assert [tuple(r) for r in one] == [tuple(r) for r in many]
