"""Profiles without reference SQL, checked against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json
import unicodedata

import pytest

from fxtally.operators.audits import currency_symbol_profile
from fxtally.sources.parquet import read_events, read_rates


def symbol_of(props):
    if props is None:
        return None
    value = json.loads(props).get("currencySymbol")
    if value is None or isinstance(value, (dict, list)):
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    return value if isinstance(value, str) else json.dumps(value)


def fold(raw):
    text = unicodedata.normalize("NFKC", raw).strip().upper()
    return "USDCE" if text == "USDC.E" else text


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_currency_symbol_profile_matches_python(spark, data_dir, tables):
    events = read_events(spark, f"{data_dir}/{tables}/market_events.parquet")
    rates = read_rates(spark, f"{data_dir}/{tables}/fx_rates.parquet")
    rate_rows = [tuple(r) for r in rates.collect()]
    priced = {(d, s) for d, r, s in rate_rows if d is not None and s is not None and r is not None}
    rated = {s for _, _, s in rate_rows if s is not None}

    expected: dict = {}
    for ts, props in events.select("ts", "props").collect():
        raw = symbol_of(props)
        cur = "USDCE" if raw == "USDC.E" else raw
        day = None if ts is None else (ts - dt.datetime(1970, 1, 1)).days
        day = None if day is None else dt.date(1970, 1, 1) + dt.timedelta(days=day)
        n, p = expected.get(raw, (0, 0))
        expected[raw] = (n + 1, p + ((day, cur) in priced))
    want = {}
    for raw, (n, p) in expected.items():
        cur = "USDCE" if raw == "USDC.E" else raw
        is_rated = cur is not None and cur in rated
        near = None
        if not is_rated and raw is not None and fold(raw) in rated:
            near = fold(raw)
        want[raw] = (cur, n, p, is_rated, near)

    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        got = {r.raw_symbol: tuple(r)[1:] for r in currency_symbol_profile(events, rates).collect()}
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert got == want
