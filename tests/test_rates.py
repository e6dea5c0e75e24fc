"""Rates side: response decoding, NDJSON scanning and per-day landing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fxtally.plans.rates import rate_response_audit, rates_daily_write, rates_ingest, stale_quotes
from fxtally.sources.rate_responses import rate_records
from fxtally.sources.rates_ndjson import parse_rate_lines, read_rates_ndjson
from fxtally.sources.sinks import read_daily_rates, write_daily_rates
from tests.fixtures import D15, RESPONSE_BODY, RESPONSE_RECORDS
from tests.helpers import SPARK_ERRORS, lines_frame, write_files

SCHEMA = "fetch_date date, fetched_at timestamp, body string"


def responses(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def at(hour):
    return dt.datetime(2024, 4, 16, hour)


def test_response_fixture_records(spark):
    got = rate_records(responses(spark, (D15, at(0), RESPONSE_BODY))).collect()
    assert sorted((r.symbol, r.rate, r.date) for r in got) == sorted(RESPONSE_RECORDS)
    assert all(r.fetch_date == D15 for r in got)


@pytest.mark.parametrize("body", ['{"rates":[]}', '{"error":"x"}', "{}"])
def test_bodies_without_quotes_give_no_rows(spark, body):
    assert rate_records(responses(spark, (D15, at(0), body))).count() == 0


# Made-up broken bodies: malformed JSON, an empty body, a quoted rate and
# invalid quote times.
@pytest.mark.parametrize(
    "body",
    [
        "{bad",
        "",
        '{"rates":[{"time":"2024-04-15T00:00:00Z","asset_id_quote":"SFL","rate":"1.5"}]}',
        '{"rates":[{"time":"yesterday","asset_id_quote":"SFL","rate":1.5}]}',
        '{"rates":[{"time":"2024-04-15","asset_id_quote":"SFL","rate":1.5}]}',
    ],
)
def test_bad_bodies_raise(spark, body):
    with pytest.raises(SPARK_ERRORS):
        rate_records(responses(spark, (D15, at(0), body))).collect()


def test_only_latest_response_counts(spark):
    early = '{"rates":[{"time":"2024-04-15T00:00:00Z","asset_id_quote":"SFL","rate":1}]}'
    late = '{"rates":[{"time":"2024-04-15T00:00:00Z","asset_id_quote":"SFL","rate":2}]}'
    got = rate_records(responses(spark, (D15, at(3), late), (D15, at(1), early))).collect()
    assert [(r.symbol, r.rate) for r in got] == [("SFL", 2.0)]
    audit = {r.fetched_at: r.superseded for r in rate_response_audit(
        responses(spark, (D15, at(3), late), (D15, at(1), early))).collect()}
    assert audit == {at(3): False, at(1): True}


def test_audit_counts(spark):
    row = rate_response_audit(responses(spark, (D15, at(0), RESPONSE_BODY))).first()
    assert (row.quotes, row.zero_value_quotes, row.stale_quotes, row.symbols, row.superseded) == (
        4, 1, 1, 3, False,
    )


def test_stale_quotes(spark):
    got = stale_quotes(responses(spark, (D15, at(0), RESPONSE_BODY))).collect()
    assert sorted((r.symbol, r.days_off) for r in got) == [("", (dt.date(1, 1, 1) - D15).days),
                                                           ("STALE", -1)]


def test_landing_replaces_only_rerun_days(spark, scratch):
    root = f"{scratch}/raw/exchange-rates"
    d14 = dt.date(2024, 4, 14)
    first = responses(
        spark,
        (d14, at(0), '{"rates":[{"time":"2024-04-14T00:00:00Z","asset_id_quote":"A","rate":1}]}'),
        (D15, at(0), '{"rates":[{"time":"2024-04-15T00:00:00Z","asset_id_quote":"B","rate":1}]}'),
    )
    rates_ingest(spark, first, root)
    rerun = responses(
        spark, (D15, at(5), '{"rates":[{"time":"2024-04-15T00:00:00Z","asset_id_quote":"C","rate":2}]}')
    )
    landed = rates_ingest(spark, rerun, root).collect()
    assert sorted((r.fetch_date, r.symbol, r.rate) for r in landed) == [
        (d14, "A", 1.0), (D15, "C", 2.0),
    ]


def test_failed_landing_keeps_earlier_days(spark, scratch):
    root = f"{scratch}/raw/exchange-rates"
    good = responses(spark, (D15, at(0), RESPONSE_BODY))
    rates_ingest(spark, good, root)
    bad = responses(spark, (D15, at(1), '{"rates":[{"rate":"x"}]}'))
    with pytest.raises(SPARK_ERRORS):
        rates_ingest(spark, bad, root)
    assert read_daily_rates(spark, root).count() == len(RESPONSE_RECORDS)


def test_ndjson_scan_both_layouts(spark, scratch):
    flat = ['{"symbol":"SFL","rate":20,"date":"2024-04-15"}',
            '{"symbol":"","rate":0,"date":"0001-01-01"}']
    nested = ['{"date":"2024-04-14","rate":4e-05,"symbol":"DUST","extra":1}']
    write_files(scratch, {
        "raw/exchange-rates/2024-04-15.json": flat,
        "raw/exchange-rates/fetch_date=2024-04-15/part-00000.json": nested,
    })
    got = sorted(tuple(r) for r in read_rates_ndjson(spark, f"{scratch}/raw/exchange-rates").collect())
    assert got == [
        (dt.date(1, 1, 1), 0.0, ""),
        (dt.date(2024, 4, 14), 4e-05, "DUST"),
        (D15, 20.0, "SFL"),
    ]


# Made-up malformed rate lines.
@pytest.mark.parametrize(
    "line",
    [
        '{"symbol":"SFL","rate":"1.5","date":"2024-04-15"}',
        '{"symbol":5,"rate":1.5,"date":"2024-04-15"}',
        '{"symbol":"SFL","rate":1.5,"date":"2024-4-15"}',
        '{"symbol":"SFL","rate":1.5,"date":"2024-02-30"}',
        '["SFL",1.5]',
        "not json",
        '{"symbol":"SFL","rate":1.5} {"symbol":"B","rate":2}',
        '{"symbol":"SFL","rate":1.5} x',
        "",
    ],
)
def test_ndjson_scan_is_strict(spark, scratch, line):
    files = {"raw/exchange-rates/2024-04-15.json": ['{"symbol":"A","rate":1}', line]}
    with pytest.raises(SPARK_ERRORS):
        parse_rate_lines(lines_frame(spark, files)).collect()
    write_files(scratch, files)
    with pytest.raises(SPARK_ERRORS):
        read_rates_ndjson(spark, f"{scratch}/raw/exchange-rates").collect()


def test_ndjson_missing_and_null_fields(spark):
    lines = lines_frame(spark, {"f.json": ['{"symbol":null,"rate":1}', "{}"]})
    got = [tuple(r)[2:] for r in parse_rate_lines(lines).orderBy("line_no").collect()]
    assert got == [(None, 1.0, None), (None, None, None)]


def test_daily_write_rerun_ends_with_latest(spark, scratch):
    root = f"{scratch}/raw/exchange-rates"
    early = '{"rates":[{"time":"2024-04-15T00:00:00Z","asset_id_quote":"OLD","rate":1}]}'
    late = '{"rates":[{"time":"2024-04-15T00:00:00Z","asset_id_quote":"NEW","rate":1}]}'
    out = rates_daily_write(spark, responses(spark, (D15, at(1), early), (D15, at(2), late)), root)
    assert [r.symbol for r in out.collect()] == ["NEW"]


def test_write_daily_rates_one_file_per_day(spark, scratch):
    records = rate_records(responses(spark, (D15, at(0), RESPONSE_BODY)))
    write_daily_rates(records.repartition(4), f"{scratch}/r")
    import glob

    assert len(glob.glob(f"{scratch}/r/fetch_date=2024-04-15/*.json")) == 1
    assert read_daily_rates(spark, f"{scratch}/r").where(F.col("symbol") == "STALE").count() == 1


def test_an_empty_answer_replaces_what_a_day_had(spark, scratch):
    quote = '{"rates":[{"time":"%s","asset_id_quote":"%s","rate":1}]}'
    d14 = dt.date(2024, 4, 14)
    other = (d14, at(0), quote % ("2024-04-14T00:00:00Z", "KEPT"))
    old = (D15, at(1), quote % ("2024-04-15T00:00:00Z", "OLD"))
    empty = (D15, at(2), '{"rates":[]}')
    daily = rates_daily_write(spark, responses(spark, other, old, empty), f"{scratch}/daily")
    assert [(r.fetch_date, r.symbol) for r in daily.collect()] == [(d14, "KEPT")]
    rates_ingest(spark, responses(spark, other, old), f"{scratch}/ingest")
    rerun = rates_ingest(spark, responses(spark, empty), f"{scratch}/ingest")
    assert [(r.fetch_date, r.symbol) for r in rerun.collect()] == [(d14, "KEPT")]
    # Files landed this way load as rates of the other day only.
    assert [r.symbol for r in read_rates_ndjson(spark, f"{scratch}/ingest").collect()] == ["KEPT"]
