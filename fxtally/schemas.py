"""Fixed schemas of the events, rates and result tables.

Nothing is inferred: every reader and table creation uses these. All
columns are nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen event columns, in load order.
EVENT_COLUMNS = [
    "app", "ts", "event", "project_id", "source", "ident", "user_id", "session_id",
    "country", "device_type", "device_os", "device_os_ver", "device_browser",
    "device_browser_ver", "props", "nums",
]

_EVENT_TYPES = {"ts": T.TimestampType(), "project_id": T.LongType(), "ident": T.LongType()}

EVENTS = T.StructType(
    [T.StructField(c, _EVENT_TYPES.get(c, T.StringType()), True) for c in EVENT_COLUMNS]
)

# The CSV header line of a landed events file.
EVENTS_HEADER = ",".join(EVENT_COLUMNS)

RATES = T.StructType([
    T.StructField("date", T.DateType(), True),
    T.StructField("rate", T.DoubleType(), True),
    T.StructField("symbol", T.StringType(), True),
])

RESULT = T.StructType([
    T.StructField("date", T.DateType(), True),
    T.StructField("project_id", T.LongType(), True),
    T.StructField("num_transactions", T.LongType(), True),
    T.StructField("total_volume_usd", T.DoubleType(), True),
])

# Landed event lines that could not be loaded, with the column at fault.
REJECTED_LINES = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
    T.StructField("bad_column", T.StringType(), True),
])

# Exact type of native-currency amounts.
AMOUNT = T.DecimalType(38, 9)


def ddl(schema: T.StructType) -> str:
    """Spark DDL column list of a schema, for CREATE TABLE."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
