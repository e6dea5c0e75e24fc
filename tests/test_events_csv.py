"""Strict CSV scanning of landed event lines, checked against a plain-Python parser."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from fxtally import schemas
from fxtally.plans.landing import events_csv_validate, landing_day_impact
from fxtally.sources.events_csv import parse_event_lines, read_events_csv
from tests.fixtures import GOLDEN_EVENT_LINES, HEADER
from tests.helpers import SPARK_ERRORS, event_lines, lines_frame, write_files


def split_csv(line: str) -> list[str | None]:
    """Plain-Python splitter: quoted cells unquoted, "" -> ", empty unquoted cell -> None."""
    cells, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while True:
                j = line.index('"', i)
                buf.append(line[i:j])
                if j + 1 < n and line[j + 1] == '"':
                    buf.append('"')
                    i = j + 2
                else:
                    i = j + 1
                    break
            cells.append("".join(buf))
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            cells.append(line[i:j] if j > i else None)
            i = j
        if i >= n:
            return cells
        assert line[i] == ","
        i += 1


_TS = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?$")


def parse_ts(text):
    if text is None:
        return None
    m = _TS.match(text)
    zone = m.group(3) or "+00:00"
    zone = "+00:00" if zone == "Z" else zone
    moment = dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}{zone}")
    return moment.astimezone(dt.timezone.utc).replace(tzinfo=None)


def python_scan(lines):
    out = []
    for file_name, line_no, line in lines:
        if line_no == 1:
            continue
        cells = split_csv(line)
        assert len(cells) == 16
        row = dict(zip(schemas.EVENT_COLUMNS, cells))
        for c in ("props", "nums"):
            if row[c] is not None:
                json.loads(row[c])
        row["ts"] = parse_ts(row["ts"])
        for c in ("project_id", "ident"):
            row[c] = None if row[c] is None else int(row[c])
        out.append((file_name, line_no, *[row[c] for c in schemas.EVENT_COLUMNS]))
    return out


@pytest.fixture(scope="module")
def utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    yield
    spark.conf.unset("spark.sql.session.timeZone")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_scan_matches_plain_python_parser(spark, data_dir, utc, tables):
    lines = spark.read.parquet(f"{data_dir}/{tables}/event_files.parquet")
    expected = python_scan([tuple(r) for r in lines.collect()])
    got = [tuple(r) for r in parse_event_lines(lines).collect()]
    assert sorted(got, key=lambda r: (r[0], r[1])) == sorted(expected, key=lambda r: (r[0], r[1]))


def test_golden_lines_keep_text_exactly(spark, utc):
    extra = 'a ,"",e,1,"",99,,,,,,,,,"",""'  # made up: a trailing space and quoted empty cells
    scanned = parse_event_lines(event_lines(spark, [*GOLDEN_EVENT_LINES, extra])).collect()
    rows = {r.ident: r for r in scanned}
    assert rows[1].props == '{"currencySymbol":"SFL","note":"a,b"}'
    assert rows[1].line_no == 2
    assert rows[10].ts == dt.datetime(2024, 4, 16, 4, 30)
    assert rows[14].ts is None and rows[14].nums is None
    assert rows[13].project_id is None
    assert (rows[2].app, rows[2].event, rows[2].source, rows[2].user_id) == ("shop", "sell", None, None)
    odd = [r for r in scanned if r.app == "a "][0]
    assert (odd.ts, odd.event, odd.project_id, odd.source, odd.props, odd.nums) == (None, "e", 1, "", None, None)


# Made-up malformed lines: a short row, a long row, non-integer ids, an
# unreadable time, broken JSON, a JSON member named twice, text after the JSON
# document, a line cut off inside its last cell, a quote inside a plain cell, a
# repeated header and a blank line.
@pytest.mark.parametrize(
    "bad",
    [
        'shop,2024-04-15 02:15:07,buy,1,web,1,u1,s1,DE,desktop,linux,6,firefox,124,{}',
        'shop,2024-04-15 02:15:07,buy,1,web,1,u1,s1,DE,desktop,linux,6,firefox,124,{},{},x',
        'shop,2024-04-15 02:15:07,buy,one,web,1,u1,s1,DE,desktop,linux,6,firefox,124,{},{}',
        'shop,2024-04-15 02:15:07,buy,1,web,1.5,u1,s1,DE,desktop,linux,6,firefox,124,{},{}',
        'shop,15/04/2024,buy,1,web,1,u1,s1,DE,desktop,linux,6,firefox,124,{},{}',
        'shop,2024-04-15 02:15:07,buy,1,web,1,u1,s1,DE,desktop,linux,6,firefox,124,"{bad",{}',
        'shop,2024-04-15 02:15:07,buy,1,web,1,u1,s1,DE,desktop,linux,6,firefox,124,{},"{""a"":1,""a"":2}"',
        'shop,2024-04-15 02:15:07,buy,1,web,1,u1,s1,DE,desktop,linux,6,firefox,124,{} {},{}',
        'shop,2024-04-15 02:15:07,buy,1,web,1,u1,s1,DE,desktop,linux,6,firefox,124,{},"{}',
        'sh"op,2024-04-15 02:15:07,buy,1,web,1,u1,s"1,DE,desktop,linux,6,firefox,124,{},{}',
        HEADER,
        "",
    ],
)
def test_malformed_line_fails_scan_and_is_reported(spark, bad):
    lines = event_lines(spark, [GOLDEN_EVENT_LINES[0], bad])
    with pytest.raises(SPARK_ERRORS, match="malformed event line"):
        parse_event_lines(lines).collect()
    # Even a plan that reads one column validates every line.
    with pytest.raises(SPARK_ERRORS, match="malformed event line"):
        parse_event_lines(lines).select("app").collect()
    report = events_csv_validate(lines).first()
    assert (report.data_lines, report.bad_lines, report.header_ok, report.first_bad_line) == (
        2, 1, True, 3,
    )


def test_validate_header_and_empty_files(spark):
    lines = lines_frame(
        spark,
        {
            "raw/events/2024-01-01/a.csv": [HEADER],
            "raw/events/2024-01-01/b.csv": [HEADER.upper(), GOLDEN_EVENT_LINES[1]],
        },
    )
    got = {r.file_name: tuple(r)[1:] for r in events_csv_validate(lines).collect()}
    assert got == {
        "raw/events/2024-01-01/a.csv": (0, 0, True, None),
        "raw/events/2024-01-01/b.csv": (1, 0, False, None),
    }


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_landing_day_impact_matches_plain_python_count(spark, data_dir, utc, tables):
    lines = spark.read.parquet(f"{data_dir}/{tables}/event_files.parquet")
    scanned = python_scan([tuple(r) for r in lines.collect()])
    groups: dict = {}
    for row in scanned:
        landing = dt.date.fromisoformat(re.search(r"raw/events/([^/]+)/", row[0]).group(1))
        ts = row[3]
        key = (landing, ts.date() if ts else None)
        lines_n, files = groups.get(key, (0, set()))
        groups[key] = (lines_n + 1, files | {row[0]})
    expected = {
        k: (n, len(f), None if k[1] is None else k[1] < k[0]) for k, (n, f) in groups.items()
    }
    got = {(r.landing_day, r.event_date): (r.lines, r.files, r.late)
           for r in landing_day_impact(lines).collect()}
    assert got == expected


def test_read_events_csv_from_files(spark, scratch, utc):
    write_files(scratch, {
        "raw/events/2024-04-15/events-1.csv": [HEADER, *GOLDEN_EVENT_LINES[:5]],
        "raw/events/2024-04-16/events-2.csv": [HEADER, *GOLDEN_EVENT_LINES[5:]],
    })
    files = read_events_csv(spark, f"{scratch}/raw/events")
    from_table = parse_event_lines(event_lines(spark)).drop("file_name", "line_no")
    assert sorted(map(tuple, files.collect()), key=str) == sorted(
        map(tuple, from_table.collect()), key=str
    )
    assert files.columns == schemas.EVENT_COLUMNS


@pytest.mark.parametrize("lines", [[HEADER, "a,b"], [HEADER, ""], [HEADER, HEADER], ["app,ts"], []])
def test_read_events_csv_rejects_bad_file(spark, scratch, lines):
    write_files(scratch, {
        "raw/events/2024-04-14/e.csv": [HEADER, *GOLDEN_EVENT_LINES],
        "raw/events/2024-04-15/e.csv": [*lines, GOLDEN_EVENT_LINES[0]],
    })
    with pytest.raises(SPARK_ERRORS, match="malformed event"):
        read_events_csv(spark, f"{scratch}/raw/events").collect()


def test_late_volume_revision_agrees_with_volume_and_landing(spark, data_dir, utc):
    import math

    from pyspark.sql import functions as F

    from fxtally.plans.landing import events_csv_scan, late_volume_revision
    from fxtally.plans.volume import daily_project_volume
    from fxtally.sources.parquet import read_rates

    lines = spark.read.parquet(f"{data_dir}/sf0.01/event_files.parquet")
    rates = read_rates(spark, f"{data_dir}/sf0.01/fx_rates.parquet")
    got = {r.date: r for r in late_volume_revision(lines, rates).collect()}

    scanned = events_csv_scan(lines)
    per_day = scanned.groupBy(F.to_date("ts").alias("date")).count().collect()
    assert {r.date: r["count"] for r in per_day} == {d: r.rows for d, r in got.items()}

    late = {}
    for r in landing_day_impact(lines).collect():
        if r.late:
            late[r.event_date] = late.get(r.event_date, 0) + r.lines
    assert {d: r.late_rows for d, r in got.items() if r.late_rows} == late
    assert late, "the tables promise late rows"

    volume = {}
    for r in daily_project_volume(scanned, rates).collect():
        if r.total_volume_usd is not None:
            volume[r.date] = volume.get(r.date, 0.0) + r.total_volume_usd
    for day, row in got.items():
        if day in volume:
            assert math.isclose(row.volume_usd, volume[day], rel_tol=1e-9)
        else:
            assert row.volume_usd is None
        if row.late_rows == 0:
            assert row.late_volume_usd is None
