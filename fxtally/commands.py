"""The rates job and the warehouse job as commands.

    python -m fxtally fetch-rates --date 2024-04-15 --landing /data/raw/exchange-rates \
        --archive /data/rates-requests --service https://rates.example.com/v1 \
        --key-header X-API-Key --key-env RATES_KEY
    python -m fxtally fill-result --events /data/raw/events --rates /data/raw/exchange-rates \
        --location /data/warehouse --database marketplace --result-table volume
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from fxtally.plans.backfill import days_to_request_again, rates_backfill_recovery
from fxtally.plans.warehouse import load_and_aggregate
from fxtally.sources.fetch import ArchiveTransport, HttpTransport, request_to_archive
from fxtally.sources.tables import EVENTS_TABLE, RATES_TABLE, RESULT_TABLE


def fetch_rates(argv: list[str]) -> int:
    """Request daily rates and land each day's last good answer; fails when a day has none."""
    parser = argparse.ArgumentParser(prog="fxtally fetch-rates", description=fetch_rates.__doc__)
    parser.add_argument("--date", required=True, help="first day to request, YYYY-MM-DD")
    parser.add_argument("--until", help="last day to request (default: the first)")
    parser.add_argument("--landing", required=True, help="folder to land the rates in, one folder per day")
    parser.add_argument("--archive", required=True, help="table that keeps every answer")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--service", help="address of the rates service")
    source.add_argument("--saved", help="folder of saved answers, <YYYY-MM-DD>.json, to read instead")
    parser.add_argument("--key-header", default="X-API-Key", help="request header that takes the key")
    parser.add_argument("--key-env", default="RATES_KEY", help="environment variable that holds the key on executors")
    args = parser.parse_args(argv)
    transport = ArchiveTransport(args.saved) if args.saved else HttpTransport(args.service, args.key_header, args.key_env)
    spark = SparkSession.builder.appName("fxtally fetch-rates").getOrCreate()
    requests = request_to_archive(spark, args.date, args.until or args.date, transport, args.archive)
    rates_backfill_recovery(spark, requests, args.landing)
    again = [str(r.fetch_date) for r in days_to_request_again(requests).orderBy("fetch_date").collect()]
    if again:
        print("no good answer yet for:", *again, file=sys.stderr)
    return 1 if again else 0


def fill_result(argv: list[str]) -> int:
    """Load landed events and rates into new tables and write the daily volume to a third."""
    parser = argparse.ArgumentParser(prog="fxtally fill-result", description=fill_result.__doc__)
    parser.add_argument("--events", required=True, help="folder of landed event CSV files")
    parser.add_argument("--rates", required=True, help="folder of landed rates")
    parser.add_argument("--location", required=True, help="folder for the tables' files")
    parser.add_argument("--database", required=True, help="namespace to create")
    parser.add_argument("--events-table", default=EVENTS_TABLE, help="name of the events table")
    parser.add_argument("--rates-table", default=RATES_TABLE, help="name of the rates table")
    parser.add_argument("--result-table", default=RESULT_TABLE, help="name of the result table")
    args = parser.parse_args(argv)
    names = {EVENTS_TABLE: args.events_table, RATES_TABLE: args.rates_table, RESULT_TABLE: args.result_table}
    spark = SparkSession.builder.appName("fxtally fill-result").getOrCreate()
    load_and_aggregate(spark, args.events, args.rates, args.database, args.location, names=names)
    return 0


COMMANDS = {"fetch-rates": fetch_rates, "fill-result": fill_result}
