"""Every job, run over a folder of loaded Parquet tables.

A table folder holds ``market_events``, ``fx_rates``, ``event_files``,
``rate_files`` and ``rate_responses`` as ``<name>.parquet``.  Each
function here takes ``(spark, folder)`` and returns the job's result as
a DataFrame.  Jobs that write tables (landings, catalog tables, stores)
write them under a new folder inside the session's shared
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fxtally.operators import amounts, audits, json_profile, rate_checks
from fxtally.operators.ordering import order_result as order_rows
from fxtally.plans import apps, backfill, landing, rates, rates_master, reports, revisions, step_views, users, volume, warehouse
from fxtally.plans.refresh import daily_volume_refresh as run_refresh
from fxtally.session import run_dir
from fxtally.sources import tables
from fxtally.sources.parquet import read_event_lines, read_events, read_rates, read_table
from fxtally.sources.rates_ndjson import parse_rate_lines
from fxtally.sources.sinks import write_and_read
from fxtally.streaming.incremental import event_stream
from fxtally.streaming.incremental import incremental_daily_volume as run_incremental


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_events(spark, f"{folder}/market_events.parquet")


def _rates(spark: SparkSession, folder: str) -> DataFrame:
    return read_rates(spark, f"{folder}/fx_rates.parquet")


def daily_project_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction count and USD volume per UTC day and project, in day, project order."""
    return volume.daily_project_volume(_events(spark, folder), _rates(spark, folder))


def daily_currency_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count and exact native total per day, project and currency, before conversion."""
    return volume.currency_totals(_events(spark, folder))


def daily_project_currency_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Drill-down of the daily volume per day, project and currency, with matched rate rows."""
    return volume.daily_project_currency_volume(_events(spark, folder), _rates(spark, folder))


def daily_currency_volume_usd(spark: SparkSession, folder: str) -> DataFrame:
    """Count, native total, rate rows and USD volume per day and currency across projects."""
    return volume.daily_currency_volume_usd(_events(spark, folder), _rates(spark, folder))


def event_usd_values(spark: SparkSession, folder: str) -> DataFrame:
    """USD value of every event under each matching daily rate row."""
    return volume.event_usd_values(_events(spark, folder), _rates(spark, folder))


def unpriced_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and currency, the rows and native value left out of USD volume for lack of a rate."""
    return volume.unpriced_volume(_events(spark, folder), _rates(spark, folder))


def rate_gap_fill_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Per unpriced day and currency, the nearest rates and the volume carrying would add."""
    return volume.rate_gap_fill_preview(_events(spark, folder), _rates(spark, folder))


def volume_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, event rows against reported transactions, showing inflation by repeated rates."""
    return volume.volume_reconciliation(_events(spark, folder), _rates(spark, folder))


def volume_by_app(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction count and USD volume per UTC day and app, spellings of its name taken together."""
    return apps.volume_by_app(_events(spark, folder), _rates(spark, folder))


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per app and month of first activity, how many users come back in each later month."""
    return apps.user_retention(_events(spark, folder))


def rate_revision_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Day-project results that refetched rates change, with old and new values."""
    responses = read_table(spark, f"{folder}/rate_responses.parquet")
    return revisions.rate_revision_impact(_events(spark, folder), responses)


def event_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-event day, raw and normalized symbol and exact amount, written as a table."""
    rows = amounts.event_amounts(_events(spark, folder))
    return write_and_read(spark, rows, f"{run_dir(spark, 'event-amounts')}/event_amounts")


def rate_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per rated symbol, how completely the daily series covers the first half of 2024."""
    return audits.rate_coverage(_rates(spark, folder))


def rate_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Day-symbol pairs with more than one rate row."""
    return audits.rate_duplicates(_rates(spark, folder))


def duplicate_event_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Event rows delivered more than once, identical in all sixteen columns."""
    return audits.duplicate_event_rows(_events(spark, folder))


def amount_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per project, rows whose amount or symbol explains a volume gap."""
    return audits.amount_quality(_events(spark, folder))


def currency_symbol_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw symbol with its normalized form, priced rows and likely rated spelling."""
    return audits.currency_symbol_profile(_events(spark, folder), _rates(spark, folder))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_event_lines(spark, f"{folder}/event_files.parquet")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, f"{folder}/{name}.parquet")


def events_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Strict scan of landed event CSV lines into the typed events schema."""
    return landing.events_csv_scan(_lines(spark, folder))


def events_csv_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed event file: data lines, rejected lines and header check, without failing."""
    return landing.events_csv_validate(_lines(spark, folder))


def landing_day_impact(spark: SparkSession, folder: str) -> DataFrame:
    """For each landing day, the event days its lines fall on and whether they are late."""
    return landing.landing_day_impact(_lines(spark, folder))


def late_volume_revision(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day, the rows and USD volume that landed on a later day."""
    return landing.late_volume_revision(_lines(spark, folder), _rates(spark, folder))


def rates_ndjson_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Strict scan of landed rate NDJSON lines into date, rate and symbol."""
    return parse_rate_lines(_table(spark, folder, "rate_files"))


def rates_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land the latest archived response of each day as NDJSON rate records, one folder per day."""
    root = f"{run_dir(spark, 'rates-ingest')}/raw/exchange-rates"
    return rates.rates_ingest(spark, _table(spark, folder, "rate_responses"), root)


def rates_backfill_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Land each day's last good answer of a backfill in which requests failed."""
    root = f"{run_dir(spark, 'rates-recovery')}/raw/exchange-rates"
    return backfill.rates_backfill_recovery(spark, _table(spark, folder, "rate_fetches"), root)


def rates_master_merge(spark: SparkSession, folder: str) -> DataFrame:
    """One rate per day and symbol, from the daily job's answers and those of a backfill."""
    path = f"{run_dir(spark, 'rates-master')}/rates"
    return rates_master.rates_master_merge(spark, _table(spark, folder, "rate_responses"), _table(spark, folder, "rate_fetches"), path)


def days_to_request_again(spark: SparkSession, folder: str) -> DataFrame:
    """Days of a backfill that have no good answer yet."""
    return backfill.days_to_request_again(_table(spark, folder, "rate_fetches"))


def rates_to_result_run(spark: SparkSession, folder: str) -> DataFrame:
    """Land the archived rates, load them with all event lines, and fill a result table."""
    database = f"fx_{uuid.uuid4().hex[:12]}"
    responses, lines = _table(spark, folder, "rate_responses"), _lines(spark, folder)
    return warehouse.rates_to_result_run(spark, responses, lines, database, run_dir(spark, "rates-to-result"))


def tolerant_event_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load good event lines, set bad ones aside, and say how each line was loaded."""
    database = f"fx_{uuid.uuid4().hex[:12]}"
    return warehouse.tolerant_event_load(spark, _lines(spark, folder), database, run_dir(spark, "tolerant-load"))


def volume_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction count and USD volume at every level of day, app and project."""
    return reports.volume_cube(_events(spark, folder), _rates(spark, folder))


def weekly_project_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The top projects of each week by USD volume, and where each stood the week before."""
    return reports.weekly_project_ranking(_events(spark, folder), _rates(spark, folder))


def distinct_users_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per app and day, week and month, from stored daily summaries."""
    return users.distinct_users_rollup(users.add_users(spark, _events(spark, folder), f"{run_dir(spark, 'users')}/daily"))


def event_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """How many users go on from buying to selling to renting land, by month of first purchase."""
    return users.event_funnel(_events(spark, folder))


def rate_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Exchange rates far from those of the days around them."""
    return rate_checks.rate_outliers(_rates(spark, folder))


def symbol_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Rated symbols that each unrated event currency may be a misspelling of."""
    return rate_checks.symbol_suggestions(_events(spark, folder), _rates(spark, folder))


def json_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of the events' JSON columns, with its types and how often it occurs."""
    return json_profile.json_field_profile(_events(spark, folder))


def stale_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Ingested quotes dated another day than the day requested."""
    return rates.stale_quotes(_table(spark, folder, "rate_responses"))


def rate_response_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per archived response: quotes, zero-value and stale quotes, symbols, superseded."""
    return rates.rate_response_audit(_table(spark, folder, "rate_responses"))


def daily_volume_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each landing day's event files, in day order, into the maintained result table."""
    root = run_dir(spark, "volume-refresh")
    return run_refresh(spark, _lines(spark, folder), _rates(spark, folder), root)


def incremental_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the events into the maintained result table and return it."""
    root = run_dir(spark, "incremental-volume")
    events = event_stream(spark, folder, "market_events.parquet")
    return run_incremental(spark, events, _rates(spark, folder), f"{root}/store", f"{root}/checkpoint")


def rates_daily_write(spark: SparkSession, folder: str) -> DataFrame:
    """Land each day's first fetch, then rerun the refetched days, replacing only those days."""
    root = f"{run_dir(spark, 'rates-daily-write')}/raw/exchange-rates"
    return rates.rates_daily_write(spark, _table(spark, folder, "rate_responses"), root)


def load_if_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Load the events into a new one-shot table, only while it is empty."""
    root = run_dir(spark, "load-if-empty")
    database = f"fx_{uuid.uuid4().hex[:12]}"
    return tables.load_events_table(spark, _events(spark, folder), database, root)


def materialize_result(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily volume into a new four-column result table, in day, project order."""
    root = run_dir(spark, "materialize-result")
    result = volume.daily_project_volume(_events(spark, folder), _rates(spark, folder), ordered=False)
    database = f"fx_{uuid.uuid4().hex[:12]}"
    return order_rows(tables.write_result_table(spark, result, database, root))


def rates_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Every quote of every archived response, raw fields."""
    return step_views.flattened_quotes(_table(spark, folder, "rate_responses"))


def rates_project(spark: SparkSession, folder: str) -> DataFrame:
    """Rate records of every archived response, superseded ones included."""
    return step_views.projected_quotes(_table(spark, folder, "rate_responses"))


def normalize_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and normalized currency symbol per event."""
    return step_views.normalized_symbols(_events(spark, folder))


def scale_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Raw symbol, amount text and scaled exact amount per event."""
    return step_views.scaled_amounts(_events(spark, folder))


def convert_to_usd(spark: SparkSession, folder: str) -> DataFrame:
    """Currency totals with each matching rate row and the USD value."""
    return step_views.priced_currency_rows(_events(spark, folder), _rates(spark, folder))


def rates_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Currency totals with each matching rate row, before conversion."""
    return step_views.priced_currency_rows(_events(spark, folder), _rates(spark, folder)).drop("usd")


def daily_project_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The daily volume per day and project, unordered."""
    return volume.daily_project_volume(_events(spark, folder), _rates(spark, folder), ordered=False)


def order_result(spark: SparkSession, folder: str) -> DataFrame:
    """The daily volume in day, project order."""
    return volume.daily_project_volume(_events(spark, folder), _rates(spark, folder), ordered=True)


def json_scalar(spark: SparkSession, folder: str) -> DataFrame:
    """Scalar text of the symbol and amount members per event."""
    return step_views.json_scalars(_events(spark, folder))


def decimal_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Amount text and its strict decimal(38,9) value per event."""
    return step_views.decimal_amounts(_events(spark, folder))


def event_date(spark: SparkSession, folder: str) -> DataFrame:
    """Event instant and its UTC day."""
    return step_views.event_days(_events(spark, folder))


def quote_date(spark: SparkSession, folder: str) -> DataFrame:
    """Quote time text and the day written in it."""
    return step_views.quote_days(_table(spark, folder, "rate_responses"))


def request_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every requested day of the archived span with its request path and file name."""
    return step_views.request_days(_table(spark, folder, "rate_responses"))


def rates_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Number of quotes decoded from each archived response."""
    return step_views.parsed_responses(_table(spark, folder, "rate_responses"))
