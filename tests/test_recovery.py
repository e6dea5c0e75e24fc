"""Jobs that go on past failures, and both jobs from the command line."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from fxtally import schemas
from fxtally.__main__ import main
from fxtally.plans.backfill import days_to_request_again, rates_backfill_recovery
from fxtally.plans.warehouse import rates_to_result_run, tolerant_event_load
from fxtally.sources.fetch import request_to_archive
from tests.fixtures import GOLDEN_EVENT_LINES, HEADER
from tests.helpers import event_lines, lines_frame, write_files

REQUESTS = "fetch_date date, fetched_at timestamp, status bigint, body string"


def body(day: str, *rates, **other) -> str:
    return json.dumps({"rates": [{"time": f"{day}T00:00:00Z", "asset_id_quote": s, "rate": r} for s, r in rates], **other})


def request(day: int, minute: int, status, text):
    return dt.date(2024, 5, day), dt.datetime(2024, 7, 1, 0, minute), status, text


GOOD, LATER = body("2024-05-01", ("SFL", 2.0)), body("2024-05-01", ("SFL", 3.0), ("SFL", 3.0))
# Made-up answers that all count as failed.
FAILED = [
    (None, None), (500, GOOD), (302, GOOD), (None, GOOD), (200, ""), (200, None), (200, GOOD[:-5]), (200, GOOD + GOOD), (200, "<html>"),
    (200, body("2024-05-01", ("SFL", 3.0), ("X", "3.0"))), (200, GOOD.replace("T00", " at 00")), (200, '{"rates": 5}'),
]


@pytest.mark.parametrize("status, text", FAILED)
def test_failed_request_never_counts(spark, scratch, status, text):
    alone = spark.createDataFrame([request(1, 5, status, text)], REQUESTS)
    assert [r.fetch_date.day for r in days_to_request_again(alone).collect()] == [1]
    after = spark.createDataFrame([request(1, 5, status, text), request(1, 1, 200, GOOD)], REQUESTS)
    assert days_to_request_again(after).count() == 0


def test_landing_keeps_the_last_success_of_each_day(spark, scratch):
    first = [request(1, 3, 200, LATER), request(1, 1, 200, GOOD), request(1, 9, 503, GOOD), request(2, 1, 201, GOOD), request(3, 1, 200, GOOD), request(4, 1, None, None)]
    landed = rates_backfill_recovery(spark, spark.createDataFrame(first, REQUESTS), f"{scratch}/land")
    day = dt.date(2024, 5, 1)
    want = [(day, "SFL", 3.0, day)] * 2 + [(dt.date(2024, 5, d), "SFL", 2.0, day) for d in (2, 3)]
    assert sorted(map(tuple, landed.collect())) == sorted(want)
    # A later run: an error leaves day 1 as it was, an answer without quotes empties day 2.
    second = [request(1, 20, 500, "{}"), request(2, 20, 200, '{"rates": []}'), request(2, 21, 404, GOOD)]
    landed = rates_backfill_recovery(spark, spark.createDataFrame(second, REQUESTS), f"{scratch}/land")
    assert sorted(map(tuple, landed.collect())) == sorted(r for r in want if r[0].day != 2)


class FlakyTransport:
    """A made-up service that is down on one day and unreachable on another."""

    def __call__(self, day):
        if day.day == 2:
            raise TimeoutError("no answer")
        return (503, "down") if day.day == 3 else (200, GOOD)


def test_a_failed_request_costs_one_day(spark, scratch):
    requests = request_to_archive(spark, "2024-05-01", "2024-05-04", FlakyTransport(), f"{scratch}/archive")
    assert sorted((r.fetch_date.day, r.status) for r in requests.collect() if r.status) == [(1, 200), (3, 503), (4, 200)]
    assert sorted(r.fetch_date.day for r in days_to_request_again(requests).collect()) == [2, 3]
    assert rates_backfill_recovery(spark, requests, f"{scratch}/land").count() == 2


GOOD_LINE = "shop,2024-04-15 02:15:07,buy,1,web,1,u1,s1,DE,desktop,linux,6,firefox,124,{},{}"
# Made-up lines, each with the first column that can't be read.
FAULTS = [
    ("", "line"), ("a,b", "line"), (GOOD_LINE + ",x", "line"), (GOOD_LINE[:-2] + '"{}', "line"), (GOOD_LINE.replace("shop", 'sh"op"'), "line"),
    (GOOD_LINE.replace("04-15", "02-30"), "ts"), (GOOD_LINE.replace("2024-04-15", "today").replace(",1,web", ",x,web"), "ts"),
    (GOOD_LINE.replace(",1,web", ",1.0,web"), "project_id"), (GOOD_LINE.replace(",1,u1", ",9223372036854775808,u1"), "ident"),
    (GOOD_LINE.replace("{},{}", "{} {},x"), "props"), (GOOD_LINE.replace("{},{}", '"","{"'), "nums"), (GOOD_LINE.replace("{},{}", '"",""'), None),
    (GOOD_LINE.replace("shop", '" ""ＳＦＬ"" , "'), None), ("," * 15, None), (GOOD_LINE, None), (GOOD_LINE, None),
]


def test_every_line_lands_in_one_of_two_tables(spark, scratch):
    lines = lines_frame(spark, {"raw/events/2024-04-15/a.csv": [HEADER, *(line for line, _ in FAULTS)], "raw/events/2024-04-15/b.csv": ["no header", GOOD_LINE]})
    db = f"fx_test_{uuid.uuid4().hex[:10]}"
    loads = {(r.file_name[-5:], r.line_no): (r.loaded, r.bad_column) for r in tolerant_event_load(spark, lines, db, f"{scratch}/wh").collect()}
    want = {("a.csv", i + 2): (bad is None, bad) for i, (_, bad) in enumerate(FAULTS)} | {("b.csv", 2): (True, None)}
    assert loads == want
    events, rejected = spark.table(f"{db}.events"), spark.table(f"{db}.rejected_event_lines")
    assert events.schema.simpleString() == schemas.EVENTS.simpleString()
    assert events.count() == sum(loaded for loaded, _ in want.values())
    assert sorted((r.line_no, r.line, r.bad_column) for r in rejected.collect()) == [(i + 2, line, bad) for i, (line, bad) in enumerate(FAULTS) if bad]


def test_tables_without_bad_lines_or_without_lines(spark, scratch):
    db = f"fx_test_{uuid.uuid4().hex[:10]}"
    assert tolerant_event_load(spark, event_lines(spark), db, f"{scratch}/good").count() == len(GOLDEN_EVENT_LINES)
    assert spark.table(f"{db}.rejected_event_lines").count() == 0
    assert tolerant_event_load(spark, event_lines(spark, []), f"{db}_none", f"{scratch}/none").count() == 0


def test_both_jobs_from_the_command_line(spark, scratch, capsys):
    answers = {"2024-04-15": body("2024-04-15", ("SFL", 4.0)), "2024-04-16": body("2024-04-16", ("SFL", 5.0), ("MATIC", 0.5))}
    write_files(scratch, {f"saved/{day}.json": [text] for day, text in answers.items()})
    write_files(scratch, {"raw/events/2024-04-16/events-00.csv": [HEADER, *GOLDEN_EVENT_LINES]})
    fetch = ["fetch-rates", "--date", "2024-04-15", "--landing", f"{scratch}/raw/rates", "--archive", f"{scratch}/requests", "--saved", f"{scratch}/saved"]
    assert main([*fetch, "--until", "2024-04-16"]) == 0
    assert main([*fetch, "--until", "2024-04-17"]) == 1
    assert "2024-04-17" in capsys.readouterr().err
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        main([*fetch, "--until", "2024-4-17"])

    db = f"fx_test_{uuid.uuid4().hex[:10]}"
    fill = ["fill-result", "--events", f"{scratch}/raw/events", "--rates", f"{scratch}/raw/rates", "--location", f"{scratch}/wh", "--database", db]
    assert main([*fill, "--events-table", "sales", "--rates-table", "fx", "--result-table", "volume"]) == 0
    assert {t.name for t in spark.catalog.listTables(db)} >= {"sales", "fx", "volume"}

    # The same two jobs over archived answers, under the usual names, give the same rows.
    responses = spark.createDataFrame([(dt.date.fromisoformat(d), dt.datetime(2024, 5, 1), b) for d, b in answers.items()], "fetch_date date, fetched_at timestamp, body string")
    usual = rates_to_result_run(spark, responses, event_lines(spark), f"{db}_usual", f"{scratch}/usual")
    assert usual.count() > 0
    assert sorted(map(str, spark.table(f"{db}.volume").collect())) == sorted(map(str, usual.collect()))


def plain_records(text):
    """Rate records of a body by Python's own parser; None when any part is unreadable."""
    try:
        quotes = json.loads(text or "").get("rates") or []
        records = []
        for quote in quotes:
            rate, time = quote.get("rate") or 0, quote.get("time")
            if time is not None:
                dt.datetime.fromisoformat(time)
            if isinstance(rate, str) or (time is not None and len(time) < 20):
                return None
            records.append((quote.get("asset_id_quote") or "", float(rate), dt.date.fromisoformat(time[:10]) if time else dt.date(1, 1, 1)))
        return records
    except ValueError:
        return None


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_recovery_matches_a_plain_search(spark, data_dir, scratch, tables):
    requests = spark.read.parquet(f"{data_dir}/{tables}/rate_fetches.parquet")
    last = {}
    for r in sorted(requests.collect(), key=lambda r: r.fetched_at):
        records = plain_records(r.body) if r.status and 200 <= r.status < 300 else None
        if records is not None:
            last[r.fetch_date] = records
    want = sorted((day, *record) for day, records in last.items() for record in records)
    assert sorted(map(tuple, rates_backfill_recovery(spark, requests, scratch).collect())) == want
    assert {r.fetch_date for r in days_to_request_again(requests).collect()} == {r.fetch_date for r in requests.collect()} - set(last)


@pytest.mark.parametrize("tables", ["odd"])
def test_merged_rates_match_a_plain_search(spark, data_dir, scratch, tables):
    from fxtally.plans.rates_master import answered_quotes, merge_rates, rates_master_merge

    responses, requests = (spark.read.parquet(f"{data_dir}/{tables}/{name}.parquet") for name in ("rate_responses", "rate_fetches"))
    answers = [(r.fetch_date, r.fetched_at, False, r.body) for r in responses.collect()]
    answers += [(r.fetch_date, r.fetched_at, True, r.body) for r in requests.collect() if r.status and 200 <= r.status < 300 and plain_records(r.body) is not None]
    best = {}
    for fetch_date, fetched_at, backfilled, text in answers:
        for place, quote in enumerate(json.loads(text).get("rates") or []):
            if quote.get("time") and quote.get("asset_id_quote") and quote.get("rate") is not None:
                day = dt.date.fromisoformat(quote["time"][:10])
                rank = (fetch_date == day, fetched_at, fetch_date, backfilled, place, float(quote["rate"]))
                best[day, quote["asset_id_quote"]] = max(rank, best.get((day, quote["asset_id_quote"]), rank))
    want = sorted((day, symbol, r[5], r[2], r[1]) for (day, symbol), r in best.items())
    merged = rates_master_merge(spark, responses, requests, f"{scratch}/rates")
    assert sorted(map(tuple, merged.collect())) == want
    # Merging the older answers again changes nothing.
    again = merge_rates(spark, answered_quotes(responses.withColumn("status", F.lit(200)), False), f"{scratch}/rates")
    assert sorted(map(tuple, again.select(*merged.columns).collect())) == want
