"""Reports compared with plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fxtally.operators.json_profile import json_field_profile
from fxtally.operators.rate_checks import rate_outliers, symbol_suggestions
from fxtally.plans.apps import volume_by_app
from fxtally.plans.reports import volume_cube, weekly_project_ranking
from fxtally.plans.users import add_users, distinct_users_rollup, event_funnel
from fxtally.plans.volume import daily_project_volume
from fxtally.sources.parquet import read_events, read_rates
from tests.helpers import golden_events, golden_rates


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    return read_events(spark, f"{folder}/market_events.parquet"), read_rates(spark, f"{folder}/fx_rates.parquet")


def as_dict(rows, keys):
    return {tuple(r)[:keys]: tuple(r)[keys:] for r in rows}


def assert_close(got, want):
    assert got.keys() == want.keys()
    for key, (n, usd) in want.items():
        assert got[key] == (n, None if usd is None else pytest.approx(usd, rel=1e-9, abs=1e-9)), key


def test_cube_agrees_with_the_single_reports(spark, tables):
    events, rates = tables
    cube = volume_cube(events, rates).persist()
    by_project = cube.where("not all_dates and all_apps and not all_projects").select("date", "project_id", "num_transactions", "total_volume_usd")
    assert_close(as_dict(by_project.collect(), 2), as_dict(daily_project_volume(events, rates).collect(), 2))
    by_app = cube.where("not all_dates and not all_apps and all_projects").select("date", "app", "num_transactions", "total_volume_usd")
    assert_close(as_dict(by_app.collect(), 2), as_dict(volume_by_app(events, rates).collect(), 2))
    levels = cube.groupBy("all_dates", "all_apps", "all_projects").agg(F.sum("num_transactions"), F.sum("total_volume_usd")).collect()
    assert len(levels) == 8 and len({r[3] for r in levels}) == 1
    assert all(math.isclose(r[4], levels[0][4], rel_tol=1e-9) for r in levels)
    assert volume_cube(events.limit(0), rates).count() == 0


def test_weekly_ranks(spark, tables):
    events, rates = tables
    weeks = {}
    for r in daily_project_volume(events, rates).collect():
        if r.date and r.project_id is not None and r.total_volume_usd is not None:
            week = weeks.setdefault(r.date - dt.timedelta(days=r.date.weekday()), {})
            week[r.project_id] = week.get(r.project_id, 0) + r.total_volume_usd
    ranks = {(w, p): 1 + sum(other > v + 1e-9 for other in ps.values()) for w, ps in weeks.items() for p, v in ps.items()}
    got = weekly_project_ranking(events, rates, top=5).collect()
    assert {(r.week, r.project_id): r["rank"] for r in got} == {k: rank for k, rank in ranks.items() if rank <= 5}
    assert all(r.previous_rank == ranks.get((r.week - dt.timedelta(days=7), r.project_id)) for r in got)


def test_users_from_summaries(spark, tables, scratch):
    events, _ = tables
    # Late events are added to days that are stored already; adding some twice changes nothing.
    half = events.where(F.pmod(F.xxhash64("ident"), F.lit(2)) == 0)
    add_users(spark, half, f"{scratch}/users")
    add_users(spark, half.limit(500), f"{scratch}/users")
    got = as_dict(distinct_users_rollup(add_users(spark, events.subtract(half), f"{scratch}/users")).collect(), 3)
    want = {}
    for r in events.select("app", "user_id", F.date_format(F.to_utc_timestamp("ts", F.current_timezone()), "yyyy-MM-dd").alias("day")).dropna().collect():
        day = dt.date.fromisoformat(r.day)
        for period, first in (("day", day), ("week", day - dt.timedelta(days=day.weekday())), ("month", day.replace(day=1))):
            want.setdefault((r.app.lower().rstrip(" "), period, first), set()).add(r.user_id)
    assert got.keys() == want.keys()
    assert all(abs(got[k][0] - len(users)) <= max(1, 0.05 * len(users)) for k, users in want.items())


def test_funnel_matches_a_search_of_all_chains(spark, tables):
    events, _ = tables
    steps = [r.event for r in events.where("event is not null").groupBy("event").count().orderBy(F.desc("count"), "event").limit(3).collect()]
    users, most = {}, 72 * 3_600_000_000
    for r in events.select("user_id", "event", F.unix_micros("ts").alias("at")).dropna().collect():
        users.setdefault(r.user_id, []).append((r.at, r.event))
    want = {}
    for rows in users.values():
        ends = {at for at, kind in rows if kind == steps[0]}
        if not ends:
            continue
        first = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=min(ends))
        counts = want.setdefault(first.date().replace(day=1), [0, 0, 0])
        for i, kind in enumerate(steps):
            ends = ends if i == 0 else {at for at, k in rows if k == kind and any(0 < at - e <= most for e in ends)}
            counts[i] += bool(ends)
    got = event_funnel(events, steps, within_hours=72).collect()
    assert {(r.first_month, r.step): (r.event, r.users, r.share) for r in got} == {
        (month, i + 1): (steps[i], n, n / counts[0]) for month, counts in want.items() for i, n in enumerate(counts)
    }
    assert event_funnel(events.limit(0)).count() == 0


def test_outliers_match_plain_medians(spark, tables):
    _, rates = tables
    rows = {(r.date, r.symbol, r.rate) for r in rates.collect() if None not in tuple(r)}
    want = {}
    for day, symbol, rate in rows:
        near = [r for d, s, r in rows if s == symbol and 0 < abs((d - day).days) <= 7]
        if len(near) >= 5:
            median = statistics.median(near)
            spread = statistics.median(abs(r - median) for r in near)
            if abs(rate - median) > 5 * spread:
                want[day, symbol, rate] = (median, spread)
    got = as_dict(rate_outliers(rates).collect(), 3)
    assert got.keys() == want.keys() and want
    assert all(got[k] == pytest.approx(v) for k, v in want.items())


def test_suggestions_are_one_edit_away(spark):
    def event(symbol):
        return "shop,2024-04-15 02:15:07,buy,1,web,1,u1,s1,DE,desktop,linux,6,firefox,124," + '"' + json.dumps({"currencySymbol": symbol}, ensure_ascii=False).replace('"', '""') + '",{}'

    # Made-up spellings: case, width, white space, one character more, less or other, and two edits.
    symbols = ["matic", "Usdc.e", " ＳＦＬ ", "SFLX", "SL", "SAL", "SSF", "FERN", "SFL", "", "sfl", "sfl"]
    rates = spark.createDataFrame([("SFL",), ("SF",), ("MATIC",), ("USDCE",), ("A",), (None,)], "symbol string")
    got = {tuple(r) for r in symbol_suggestions(golden_events(spark, [event(s) for s in symbols]), rates).collect()}
    assert got == {
        ("matic", "MATIC", 0, 1), ("Usdc.e", "USDCE", 1, 1), (" ＳＦＬ ", "SFL", 0, 1), (" ＳＦＬ ", "SF", 1, 1), ("SFLX", "SFL", 1, 1), ("SL", "SFL", 1, 1),
        ("SL", "SF", 1, 1), ("SAL", "SFL", 1, 1), ("SSF", "SF", 1, 1), ("", "A", 1, 1), ("sfl", "SFL", 0, 2), ("sfl", "SF", 1, 2),
    }


def test_json_fields(spark, tables):
    rows = [('{"a": [1, 2, "x", {"b/c~": null}], "d": {"": true}}', "1" * 5000), (None, "[]"), ("{}", '"1"'), ('{"a": [[]], "\\u0061 ": 1.5}', None)]
    got = {tuple(r) for r in json_field_profile(spark.createDataFrame(rows, "props string, nums string")).collect()}
    assert got == {
        ("props", "", "object", 3, 3), ("props", "/a", "array", 2, 2), ("props", "/a/*", "number", 1, 2), ("props", "/a/*", "string", 1, 1),
        ("props", "/a/*", "object", 1, 1), ("props", "/a/*/b~1c~0", "null", 1, 1), ("props", "/d", "object", 1, 1), ("props", "/d/", "boolean", 1, 1),
        ("props", "/a/*", "array", 1, 1), ("props", "/a ", "number", 1, 1), ("nums", "", "number", 1, 1), ("nums", "", "array", 1, 1), ("nums", "", "string", 1, 1),
    }
    events, _ = tables
    documents = Counter(r.source for r in json_field_profile(events).where("path = ''").collect())
    assert documents.keys() == {"props", "nums"}
