"""Warehouse job: one-shot tables, guarded loads, expiry stamps, golden result from files."""

from __future__ import annotations

import datetime as dt
import math
import uuid

import pytest

from fxtally.plans.warehouse import load_and_aggregate
from fxtally.sources.tables import (
    create_database,
    create_table,
    load_if_empty,
    one_month_later,
)
from fxtally import schemas
from tests.fixtures import GOLDEN_EVENT_LINES, GOLDEN_RATE_LINES, GOLDEN_RESULT, HEADER
from tests.helpers import SPARK_ERRORS, golden_events, write_files


def database() -> str:
    return f"fx_test_{uuid.uuid4().hex[:10]}"


@pytest.mark.parametrize(
    "created, expires",
    [
        (dt.datetime(2024, 1, 31, 10, 0), dt.datetime(2024, 3, 2, 10, 0)),
        (dt.datetime(2023, 1, 31), dt.datetime(2023, 3, 3)),
        (dt.datetime(2024, 12, 15), dt.datetime(2025, 1, 15)),
        (dt.datetime(2024, 3, 31), dt.datetime(2024, 5, 1)),
    ],
)
def test_one_month_later_rolls_over(created, expires):
    assert one_month_later(created) == expires


def land_golden(root, events=None, rates=None):
    write_files(root, {
        "raw/events/2024-04-16/events-00.csv": [HEADER, *(events or GOLDEN_EVENT_LINES)],
        "raw/exchange-rates/2024-04-15.json": (rates or GOLDEN_RATE_LINES)[:3],
        "raw/exchange-rates/fetch_date=2024-04-16/part-00000.json": (rates or GOLDEN_RATE_LINES)[3:],
    })


def test_golden_from_landed_files(spark, scratch):
    land_golden(f"{scratch}/land")
    db = database()
    out = load_and_aggregate(
        spark, f"{scratch}/land/raw/events", f"{scratch}/land/raw/exchange-rates", db,
        f"{scratch}/wh", now=dt.datetime(2024, 1, 31, 8, 0),
    ).collect()
    assert [tuple(r)[:3] for r in out] == [g[:3] for g in GOLDEN_RESULT]
    for got, want in zip(out, GOLDEN_RESULT):
        assert (got[3] is None) == (want[3] is None)
        if want[3] is not None:
            assert math.isclose(got[3], want[3], abs_tol=1e-12)
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {db}.daily_volume").collect()}
    assert props["expires_at"] == "2024-03-02 08:00:00"
    assert spark.table(f"{db}.events").columns == schemas.EVENT_COLUMNS
    assert spark.table(f"{db}.events").count() == len(GOLDEN_EVENT_LINES)
    # A second run against the same namespace fails.
    with pytest.raises(SPARK_ERRORS):
        load_and_aggregate(spark, f"{scratch}/land/raw/events", f"{scratch}/land/raw/exchange-rates",
                           db, f"{scratch}/wh2")


def test_malformed_line_fails_before_any_result(spark, scratch):
    bad = GOLDEN_EVENT_LINES[0].replace('"{""currencySymbol""', '"{currencySymbol')
    land_golden(f"{scratch}/land", events=[bad, *GOLDEN_EVENT_LINES[1:]])
    db = database()
    with pytest.raises(SPARK_ERRORS):
        load_and_aggregate(spark, f"{scratch}/land/raw/events", f"{scratch}/land/raw/exchange-rates",
                           db, f"{scratch}/wh")
    # The tables created so far stay, empty.
    assert spark.table(f"{db}.events").count() == 0
    assert spark.table(f"{db}.daily_volume").count() == 0


def test_load_requires_empty_table(spark, scratch):
    db = database()
    create_database(spark, db, scratch)
    name = create_table(spark, db, "events", schemas.EVENTS, f"{scratch}/events")
    load_if_empty(spark, name, golden_events(spark))
    with pytest.raises(RuntimeError, match="not empty"):
        load_if_empty(spark, name, golden_events(spark))
    with pytest.raises(SPARK_ERRORS):
        create_table(spark, db, "events", schemas.EVENTS, f"{scratch}/events2")
