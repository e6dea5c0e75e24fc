"""Column functions: JSON scalars, exact amounts, day rules, symbols."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fxtally.functions.amounts import convert_to_usd, decimal_cast, fraction_digits, scale_amount
from fxtally.functions.dates import event_date, parse_event_ts, quote_date, request_dates
from fxtally.functions.json import json_scalar
from fxtally.functions.symbols import fold_text, folded_symbol, normalize_symbol
from tests.helpers import SPARK_ERRORS


def one(spark, expr, ddl="x string", value=None):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("out")).first().out


@pytest.mark.parametrize(
    "doc, expected",
    [
        ('{"a":"SFL"}', "SFL"),
        ('{"a":"\\u017bywy"}', "Żywy"),
        ('{"a":42}', "42"),
        ('{"a":2.0}', "2.0"),
        ('{"a":12345678901.123456789}', "12345678901.123456789"),
        ('{"a":true}', "true"),
        ('{"a":null}', None),
        ('{"a":{"b":1}}', None),
        ('{"a":[1]}', None),
        ('{"b":1}', None),
        (None, None),
        ('{"x":{"a":7},"a":7.50}', "7.50"),
    ],
)
def test_json_scalar(spark, doc, expected):
    assert one(spark, json_scalar(F.col("x"), "a"), value=doc) == expected


def test_json_scalar_rejects_malformed_json(spark):
    with pytest.raises(SPARK_ERRORS):
        one(spark, json_scalar(F.col("x"), "a"), value="{bad")


@pytest.mark.parametrize(
    "text, expected",
    [
        ("0.6", Decimal("0.600000000")),
        ("1.1234567895", Decimal("1.123456790")),
        ("-1.1234567895", Decimal("-1.123456790")),
        ("1.5e18", Decimal("1500000000000000000.000000000")),
        (None, None),
    ],
)
def test_decimal_cast(spark, text, expected):
    assert one(spark, decimal_cast(F.col("x")), value=text) == expected


@pytest.mark.parametrize("text", ["abc", "", "1e29"])
def test_decimal_cast_raises(spark, text):
    with pytest.raises(SPARK_ERRORS, match="invalid amount"):
        one(spark, decimal_cast(F.col("x")), value=text)


@pytest.mark.parametrize(
    "symbol, text, expected",
    [
        ("MATIC", "1234567890500000000", Decimal("1.234567891")),
        ("MATIC", "3000000000000000000", Decimal("3.000000000")),
        ("MATIC", "499999999.9999999999", Decimal("0E-9")),
        ("MATIC", "-1500000000", Decimal("-0.000000002")),
        ("MATIC", "1.5e18", Decimal("1.500000000")),
        ("matic", "9", Decimal("9.000000000")),
        ("SFL", "10.5", Decimal("10.500000000")),
        (None, "4", Decimal("4.000000000")),
    ],
)
def test_scale_amount_rounds_once(spark, symbol, text, expected):
    df = spark.createDataFrame([(symbol, text)], "s string, t string")
    got = df.select(scale_amount(F.col("t"), F.col("s")).alias("a")).first().a
    assert got == expected


def test_fraction_digits(spark):
    df = spark.createDataFrame([("1.1234567890123",), ("2",), ("2.50",), ("1e5",)], "t string")
    assert [r.d for r in df.select(fraction_digits(F.col("t")).alias("d")).collect()] == [13, 0, 2, 0]


def test_convert_to_usd(spark):
    df = spark.createDataFrame(
        [(Decimal("10"), 4.0), (None, 0.0), (Decimal("1"), None)], "v decimal(38,9), r double"
    )
    assert [r.u for r in df.select(convert_to_usd(F.col("v"), F.col("r")).alias("u")).collect()] == [
        2.5, None, None,
    ]
    zero = spark.createDataFrame([(Decimal("1"), 0.0)], "v decimal(38,9), r double")
    with pytest.raises(SPARK_ERRORS, match="division by zero"):
        zero.select(convert_to_usd(F.col("v"), F.col("r"))).collect()


def test_event_date_is_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("select timestamp'2024-04-15 02:00:00Z' as ts, timestamp'1969-12-31 23:00:00Z' as old")
        got = df.select(event_date(F.col("ts")).alias("a"), event_date(F.col("old")).alias("b")).first()
        assert got.a == dt.date(2024, 4, 15)
        assert got.b == dt.date(1969, 12, 31)
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-01-01 01:32:04.329", dt.datetime(2024, 1, 1, 1, 32, 4, 329000)),
        ("2024-01-01T01:32:04Z", dt.datetime(2024, 1, 1, 1, 32, 4)),
        ("2024-01-01T06:59:35+05:30", dt.datetime(2024, 1, 1, 1, 29, 35)),
        ("2024-04-15T23:30:00-05:00", dt.datetime(2024, 4, 16, 4, 30)),
        ("2024-1-5 00:00:00", None),
        ("2024-02-30 00:00:00", None),
        ("yesterday", None),
    ],
)
def test_parse_event_ts(spark, text, expected):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        assert one(spark, parse_event_ts(F.col("x")), value=text) == expected
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-04-15T23:30:00-05:00", dt.date(2024, 4, 15)),
        ("2024-04-15T00:00:00.0000000Z", dt.date(2024, 4, 15)),
        ("2024-04-14T23:59:59Z", dt.date(2024, 4, 14)),
        (None, None),
    ],
)
def test_quote_date_keeps_its_own_offset(spark, text, expected):
    assert one(spark, quote_date(F.col("x")), value=text) == expected


@pytest.mark.parametrize("text", ["2024-04-15", "2024-13-01T00:00:00Z", "soon"])
def test_quote_date_rejects_invalid_time(spark, text):
    with pytest.raises(SPARK_ERRORS, match="RFC 3339"):
        one(spark, quote_date(F.col("x")), value=text)


def test_request_dates(spark):
    days = spark.range(1).select(F.explode(request_dates("2024-02-28", "2024-03-01")).alias("d"))
    assert [r.d for r in days.collect()] == [
        dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1)
    ]
    with pytest.raises(ValueError):
        request_dates("2024-4-5", "2024-04-06")


def test_normalize_symbol_is_exact(spark):
    df = spark.createDataFrame([("USDC.E",), ("Usdc.e",), ("SFL",), (None,)], "s string")
    got = [r.n for r in df.select(normalize_symbol(F.col("s")).alias("n")).collect()]
    assert got == ["USDCE", "Usdc.e", "SFL", None]


def test_folded_symbol(spark):
    # Made-up spellings of rated symbols: padded, lower-case, full-width.
    df = spark.createDataFrame([(" SFL",), ("matic",), ("ＳＦＬ",), ("Usdc.e",), (None,)], "s string")
    got = [r.f for r in df.select(folded_symbol(F.col("s")).alias("f")).collect()]
    assert got == ["SFL", "MATIC", "SFL", "USDCE", None]
    assert fold_text("　sfl\t") == "SFL"


def test_amounts_match_python_decimal_on_generated_text(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal, localcontext

    rng = random.Random(7)
    cases = []
    for _ in range(3000):
        digits = rng.randint(1, 25)
        whole = str(rng.randint(0, 10**digits - 1))
        frac = "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 14)))
        text = whole + ("." + frac if frac else "")
        if rng.random() < 0.2:
            text = "-" + text
        if rng.random() < 0.1:
            text = f"{text}e{rng.randint(-5, 5)}"
        symbol = rng.choice(["MATIC", "SFL", "matic", None])
        cases.append((symbol, text))

    def expected(symbol, text):
        with localcontext() as ctx:
            ctx.prec = 80
            value = Decimal(text)
            if symbol == "MATIC":
                value = value / Decimal(10) ** 18
            rounded = value.quantize(Decimal("1e-9"), rounding=ROUND_HALF_UP)
        return rounded if abs(rounded) < Decimal(10) ** 29 else "overflow"

    fits = [(s, t) for s, t in cases if expected(s, t) != "overflow"]
    df = spark.createDataFrame(fits, "s string, t string")
    got = df.select("s", "t", scale_amount(F.col("t"), F.col("s")).alias("a")).collect()
    assert len(got) == len(fits) > 1000
    for row in got:
        assert row.a == expected(row.s, row.t), (row.s, row.t, row.a)


@pytest.mark.parametrize(
    "text, valid",
    [
        ('{"a":1}', True),
        ("[]", True),
        ('"x"', True),
        ("null", True),
        ('{"a":"b]"}', True),
        ("{} x", False),
        ("{}}", False),
        ("{} {}", False),
        ("{}, {}", False),
        ("{bad", False),
        ("", False),
        (None, None),
    ],
)
def test_is_valid_json_rejects_trailing_text(spark, text, valid):
    from fxtally.functions.json import is_valid_json

    assert one(spark, is_valid_json(F.col("x")), value=text) == valid


def test_event_times_match_python_on_generated_text(spark):
    import random

    rng = random.Random(11)
    utc = dt.timezone.utc
    cases = []
    for _ in range(2000):
        instant = dt.datetime(2024, 1, 1, tzinfo=utc) + dt.timedelta(
            seconds=rng.randint(0, 200 * 86400), microseconds=rng.choice([0, 123000, 999000])
        )
        form = rng.choice(["space", "zulu", "offset"])
        if form == "space":
            text = instant.strftime("%Y-%m-%d %H:%M:%S")
            if instant.microsecond:
                text += f".{instant.microsecond // 1000:03d}"
        elif form == "zulu":
            text = instant.replace(microsecond=0).strftime("%Y-%m-%dT%H:%M:%SZ")
            instant = instant.replace(microsecond=0)
        else:
            minutes = rng.choice([-300, -210, 0, 60, 330, 345, 540])
            zone = dt.timezone(dt.timedelta(minutes=minutes))
            local = instant.replace(microsecond=0).astimezone(zone)
            text = local.strftime("%Y-%m-%dT%H:%M:%S") + local.strftime("%z")[:3] + ":" + \
                local.strftime("%z")[3:]
            instant = instant.replace(microsecond=0)
        cases.append((text, instant.replace(tzinfo=None), instant.date()))

    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(t,) for t, _, _ in cases], "t string")
        parsed = df.select(parse_event_ts(F.col("t")).alias("ts"))
        got = parsed.select(event_date(F.col("ts")).alias("day")).collect()
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    # Timestamps are compared as UTC instants: format them in UTC on the Python side.
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        as_utc = [r.u for r in spark.createDataFrame([(t,) for t, _, _ in cases], "t string")
                  .select(parse_event_ts(F.col("t")).cast("string").alias("u")).collect()]
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    for (text, instant, day), row, text_utc in zip(cases, got, as_utc):
        assert dt.datetime.fromisoformat(text_utc) == instant, text
        assert row.day == day, text
