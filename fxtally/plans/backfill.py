"""Rates backfill from a service that sometimes fails.

Every request is kept with its status and body.  A request succeeds when its
status is 200 to 299 and all of its body can be read; anything else counts
as no answer, however good it looks.  Failures never stop the job and never
touch what a day has landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally.sources.rate_responses import try_response_records
from fxtally.sources.sinks import read_daily_rates, write_daily_rates


def last_successes(requests: DataFrame) -> DataFrame:
    """Each requested day with the ``records`` of its latest success; NULL for a day without one."""
    answered = F.col("status").between(200, 299)
    records = F.when(answered, try_response_records(F.col("body")))
    judged = requests.select("fetch_date", "fetched_at", records.alias("records"))
    # A failed request has no time to compete with.
    succeeded_at = F.when(F.col("records").isNotNull(), F.col("fetched_at"))
    return judged.groupBy("fetch_date").agg(F.max_by("records", succeeded_at).alias("records"))


def rates_backfill_recovery(spark: SparkSession, requests: DataFrame, root: str) -> DataFrame:
    """Land the records of each day's latest success under ``root`` and return all that is landed there.

    ``requests`` has ``fetch_date, fetched_at, status, body``, in any order.  A day
    without a success keeps its earlier landing; a success without quotes
    removes the day's earlier records.
    """
    landed = last_successes(requests).where("records is not null")
    write_daily_rates(landed.select("fetch_date", F.inline("records")), root, landed)
    return read_daily_rates(spark, root)


def days_to_request_again(requests: DataFrame) -> DataFrame:
    """Requested days that have no success yet."""
    return last_successes(requests).where("records is null").select("fetch_date")
