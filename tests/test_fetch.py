"""Backfill through a transport and replay of saved responses, offline."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fxtally.sources.fetch import ArchiveTransport, fetch_to_archive, rates_fetch, rates_path, rates_replay
from fxtally.sources.rate_responses import rate_records
from tests.fixtures import RESPONSE_BODY
from tests.helpers import SPARK_ERRORS, write_files

BODY = '{{"rates":[{{"time":"{day}T00:00:00Z","asset_id_quote":"SFL","rate":{rate}}}]}}'


class FailingTransport:
    """A made-up service that answers every request with an error status."""

    def __call__(self, day):
        return 503, '{"error":"unavailable"}'


def save(root, days):
    write_files(root, {f"{d}.json": [BODY.format(day=d, rate=i + 1)] for i, d in enumerate(days)})


def test_backfill_fetches_every_day_once(spark, scratch):
    save(f"{scratch}/saved", ["2024-02-28", "2024-02-29", "2024-03-01"])
    fetched = fetch_to_archive(
        spark, "2024-02-28", "2024-03-01", ArchiveTransport(f"{scratch}/saved"), f"{scratch}/archive", 2
    )
    records = rate_records(fetched).orderBy("fetch_date").collect()
    assert [(r.fetch_date, r.rate) for r in records] == [
        (dt.date(2024, 2, 28), 1.0), (dt.date(2024, 2, 29), 2.0), (dt.date(2024, 3, 1), 3.0),
    ]
    # Reading the archive again does not call the service again.
    os.remove(f"{scratch}/saved/2024-02-29.json")
    assert fetched.count() == 3


def test_missing_saved_day_raises(spark, scratch):
    save(f"{scratch}/saved", ["2024-02-28"])
    with pytest.raises(SPARK_ERRORS, match="no saved rates response"):
        rates_fetch(spark, "2024-02-28", "2024-02-29", ArchiveTransport(f"{scratch}/saved")).collect()


def test_error_status_raises(spark):
    with pytest.raises(SPARK_ERRORS, match="returned 503"):
        rates_fetch(spark, "2024-02-28", "2024-02-28", FailingTransport()).collect()


def test_replay_reads_saved_files(spark, scratch):
    write_files(f"{scratch}/saved", {"2024-04-15.json": [RESPONSE_BODY]})
    replayed = rates_replay(spark, f"{scratch}/saved").collect()
    assert [(r.fetch_date, r.body.strip()) for r in replayed] == [
        (dt.date(2024, 4, 15), RESPONSE_BODY)
    ]


def test_replay_rejects_empty_or_missing_day(spark, scratch):
    save(f"{scratch}/saved", ["2024-04-14"])
    open(f"{scratch}/saved/2024-04-15.json", "w").close()
    assert rates_replay(spark, f"{scratch}/saved", "2024-04-14", "2024-04-14").count() == 1
    with pytest.raises(SPARK_ERRORS, match="no saved rates response for 2024-04-15"):
        rates_replay(spark, f"{scratch}/saved", "2024-04-14", "2024-04-15").collect()
    with pytest.raises(SPARK_ERRORS, match="no saved rates response for 2024-04-1[56]"):
        rates_replay(spark, f"{scratch}/saved", "2024-04-14", "2024-04-16").collect()


def test_request_path():
    assert rates_path(dt.date(2024, 4, 5)) == "exchangerate/USD?time=2024-04-05"


def test_local_path():
    from fxtally.sources.fetch import local_path

    assert local_path("file:///tmp/a") == "/tmp/a"
    assert local_path("file:/tmp/a") == "/tmp/a"
    assert local_path("/tmp/a") == "/tmp/a"
