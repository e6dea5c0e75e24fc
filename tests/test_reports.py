"""Hand-computed results of the reports per app and of revised rates."""

from __future__ import annotations

import datetime as dt

import pytest

from fxtally.plans.apps import user_retention, volume_by_app
from fxtally.plans.revisions import rate_revision_impact
from tests.fixtures import D15, D16, GOLDEN_EVENT_LINES
from tests.helpers import golden_events, golden_rates


def test_spellings_of_an_app_are_taken_together(spark):
    lines = [line.replace("shop,", "SHOP  ,", 1) if i % 2 else line for i, line in enumerate(GOLDEN_EVENT_LINES)]
    found = {(r.date, r.app): (r.num_transactions, r.total_volume_usd) for r in volume_by_app(golden_events(spark, lines), golden_rates(spark)).collect()}
    assert found == {
        (None, "shop"): (1, None),
        (D15, "shop"): (9, pytest.approx(10.8230452606666667)),
        (D16, "shop"): (4, pytest.approx(1.0)),
    }


def test_users_are_counted_in_the_months_they_come_back(spark):
    # Made-up activity: u1 returns after two months, u2 never, u3 starts a month later.
    rows = [("a", "u1", "2023-12-31 23:59:59"), ("A ", "u1", "2024-02-01 00:00:00"), ("a", "u1", "2024-02-03 00:00:00")]
    rows += [("a", "u2", "2023-12-05 00:00:00"), ("a", "u3", "2024-01-05 00:00:00"), (" a", "u3", "2024-01-05 00:00:00")]
    rows += [(None, "u1", "2024-01-01 00:00:00"), ("a", None, "2024-01-01 00:00:00"), ("a", "u2", None)]
    events = spark.createDataFrame(rows, "app string, user_id string, t string").selectExpr("app", "user_id", "cast(t || 'Z' as timestamp) as ts")
    december, january = dt.date(2023, 12, 1), dt.date(2024, 1, 1)
    assert {tuple(r) for r in user_retention(events).collect()} == {
        ("a", december, 0, 2, 1.0), ("a", december, 2, 1, 0.5), ("a", january, 0, 1, 1.0), (" a", january, 0, 1, 1.0),
    }


def test_revised_rates_list_the_results_they_change(spark):
    # Made-up responses: SFL changes on the 15th and is doubled on the 16th; MATIC stays.
    def body(day, *quotes):
        return '{"rates": [%s]}' % ",".join(f'{{"time": "{day}T00:00:00Z", "asset_id_quote": "{s}", "rate": {r}}}' for s, r in quotes)

    rows = [
        ("2024-04-15", 2, body("2024-04-15", ("MATIC", 1.5), ("SFL", 40))),
        ("2024-04-15", 1, body("2024-04-15", ("SFL", 20), ("MATIC", 1.5))),
        ("2024-04-16", 1, body("2024-04-16", ("SFL", 25))),
        ("2024-04-16", 3, body("2024-04-16", ("SFL", 25), ("SFL", 25))),
    ]
    responses = spark.createDataFrame(rows, "d string, t long, body string").selectExpr("cast(d as date) as fetch_date", "timestamp_seconds(t) as fetched_at", "body")
    found = {(r.date, r.project_id): tuple(r)[2:] for r in rate_revision_impact(golden_events(spark), responses)
             .select("date", "project_id", "old_transactions", "new_transactions", "old_volume_usd", "new_volume_usd").collect()}
    assert found == {
        (D15, 1): (6, 6, pytest.approx(4.0), pytest.approx(3.0)),
        (D16, None): (1, 2, pytest.approx(-1.0), pytest.approx(-2.0)),
        (D16, 1): (3, 5, pytest.approx(2.0), pytest.approx(4.0)),
    }
