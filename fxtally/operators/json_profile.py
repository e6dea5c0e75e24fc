"""Which fields occur in JSON columns, with their types."""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors receive this module's functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def value_types(document: str) -> Counter:
    """How often each (path, type) occurs in a JSON document.

    A member adds ``/`` and its name to the path, with ``~`` and ``/`` in it written
    ``~0`` and ``~1``; an array's elements all add ``/*``.
    """
    found: Counter = Counter()
    # Only types matter, so numbers of any length are read as floats.
    left = [("", json.loads(document, parse_int=float))]
    while left:
        path, value = left.pop()
        found[path, _TYPES[type(value)]] += 1
        if isinstance(value, dict):
            left += [(f"{path}/{name.replace('~', '~0').replace('/', '~1')}", member) for name, member in value.items()]
        elif isinstance(value, list):
            left += [(f"{path}/*", element) for element in value]
    return found


def _profiled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of one task: rows leave it only once for each path and type."""
    events, occurrences = Counter(), Counter()
    for batch in batches:
        for source in batch.columns:
            for document in batch[source].dropna():
                for (path, kind), n in value_types(document).items():
                    events[source, path, kind] += 1
                    occurrences[source, path, kind] += n
    yield pd.DataFrame([(*key, n, occurrences[key]) for key, n in events.items()], columns=["source", "path", "type", "events", "occurrences"])


def json_field_profile(events: DataFrame, columns: tuple[str, ...] = ("props", "nums")) -> DataFrame:
    """Every path and type in the JSON ``columns``, with the rows that have it and how often it occurs.

    Whole documents are walked, however deep they nest, which a fixed plan of
    SQL functions can't do.  A NULL adds nothing; text that isn't JSON fails the job.
    """
    found = events.select(*columns).mapInPandas(_profiled, "source string, path string, type string, events long, occurrences long")
    return found.groupBy("source", "path", "type").agg(F.sum("events").alias("events"), F.sum("occurrences").alias("occurrences"))
