"""Landed event CSV: strict parsing by position into the events schema.

Files under ``raw/events/<day>/`` have a header line followed by one event
per line, sixteen cells in load order.  Quoted cells lose their quotes and
doubled quotes become one; an empty unquoted cell is NULL and a quoted
empty cell is the empty string; all other text is kept exactly.

Both entry points, :func:`parse_event_lines` over a table of lines and
:func:`read_events_csv` over files, split cells with Spark's CSV parser
into text and then apply the same typed checks, so a line is accepted or
rejected identically either way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally import schemas
from fxtally.functions.dates import parse_event_ts
from fxtally.functions.json import is_valid_json

# Stand-in for a quoted empty cell, so it can be told apart from an empty
# unquoted cell (NULL).
_QUOTED_EMPTY = "\u0001quoted empty cell\u0001"

CSV_OPTIONS = {
    "mode": "PERMISSIVE",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": _QUOTED_EMPTY,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_TEXT_SCHEMA = ", ".join(f"`{c}` string" for c in schemas.EVENT_COLUMNS)

_INTEGER = r"^[+-]?\d+$"


def _occurrences(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def _has_all_cells(line: Column) -> Column:
    """True when the line is exactly as many properly quoted cells as an event has columns.

    With every quoted stretch shortened to one quote, a proper cell is either
    nothing but quotes or has none.  An odd number of quotes means that the
    line ends inside a quoted cell.
    """
    outline = F.regexp_replace(line, '"[^"]*+"', '"')
    misplaced = outline.rlike('[^,"]"|"[^,"]') | (_occurrences(line, '"') % 2 != 0)
    return ~misplaced & (_occurrences(outline, ",") == len(schemas.EVENT_COLUMNS) - 1)


def split_event_lines(lines: DataFrame) -> DataFrame:
    """Every row of a table with a ``line`` column, with typed cells and ``bad_column``.

    ``bad_column`` names the first column whose cell can't be read, or is
    ``line`` when the line isn't sixteen CSV cells, or NULL for a good line.
    An empty cell is never bad, quoted or not: it is NULL, except that a quoted
    one is an empty text in a text column.  A JSON document that names a member
    twice is bad.  Header lines (``line_no`` 1) are included; callers drop them.
    """
    # The cells come out of a one-row generator rather than a projection:
    # the optimizer would otherwise push the strictness filter below the
    # parse and inline ``from_csv`` once for every cell the check reads.
    cells = F.from_csv(F.col("line"), _TEXT_SCHEMA, CSV_OPTIONS)
    others = [c for c in lines.columns if c != "line"]
    parsed = lines.select(*others, "line", F.inline(F.array(cells)))

    columns = {c: F.when(F.col(c) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(c)) for c in schemas.EVENT_COLUMNS}
    text = {c: F.when(F.col(c) != _QUOTED_EMPTY, F.col(c)) for c in ("ts", "project_id", "ident", "props", "nums")}
    columns["ts"] = parse_event_ts(text["ts"])
    for c in ("project_id", "ident"):
        columns[c] = F.when(text[c].rlike(_INTEGER), text[c].try_cast("bigint"))
    for c in ("props", "nums"):
        columns[c] = text[c]

    bad = F.when(~F.coalesce(_has_all_cells(F.col("line")), F.lit(False)), F.lit("line"))
    for c in schemas.EVENT_COLUMNS:
        if c in ("ts", "project_id", "ident"):
            bad = bad.when(text[c].isNotNull() & columns[c].isNull(), F.lit(c))
        elif c in ("props", "nums"):
            bad = bad.when(~is_valid_json(text[c]), F.lit(c))
    return parsed.select(*others, "line", *[columns[c].alias(c) for c in schemas.EVENT_COLUMNS], bad.alias("bad_column"))


def fail_on_bad(rows: DataFrame, where: Column | None = None) -> DataFrame:
    """Keep the rows, raising on the first one whose ``bad_column`` is set.

    The check is a filter, so it survives column pruning: any plan that
    reads these rows validates every one of them.
    """
    message = F.concat(F.lit("malformed event line: "), F.when(F.col("bad_column") == "line", "not 16 CSV fields").otherwise(F.concat(F.lit("unreadable "), "bad_column")))
    if "file_name" in rows.columns:
        message = F.concat(message, F.lit(" in "), F.col("file_name"))
    if "line_no" in rows.columns:
        message = F.concat(message, F.lit(" line "), F.col("line_no").cast("string"))
    check = F.when(F.col("bad_column").isNotNull(), F.raise_error(message)).otherwise(F.lit(True))
    return rows.where(check).drop("bad_column")


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Strict scan of landed event lines into ``file_name, line_no`` + the 16 event columns.

    Line 1 of each file is the header and yields no row; repeated lines
    all yield rows.  Any malformed data line fails the whole job.
    """
    data = split_event_lines(lines.where(F.col("line_no") != 1)).drop("line")
    return fail_on_bad(data)


def read_events_csv(spark: SparkSession, path: str) -> DataFrame:
    """Strictly read landed event CSV files under ``path`` into the 16 event columns.

    ``path`` may be a folder (read recursively) or a glob.  Each file must have
    the header line exactly once, so a file without it, with another one or
    with a repeated one fails.  The other lines are checked as those of a
    table are; blank ones fail.
    """
    reader = spark.read
    if not any(ch in path for ch in "*?["):
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
    lines = reader.text(path).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
    is_header = F.col("line") == F.lit(schemas.EVENTS_HEADER)
    headers = lines.groupBy("file_name").agg(F.count_if(is_header).alias("headers"))
    # One value for the whole folder, from a pass that only compares lines.
    wrong = headers.where("headers != 1").agg(F.min(F.struct("file_name", "headers"))).scalar()
    message = F.concat(F.lit("malformed event file: "), wrong["headers"].cast("string"), F.lit(" header lines in "), wrong["file_name"])
    checked = F.when(wrong.isNotNull(), F.raise_error(message)).otherwise(~is_header)
    return fail_on_bad(split_event_lines(lines.where(checked)).drop("line")).drop("file_name")


def validate_event_files(lines: DataFrame) -> DataFrame:
    """Per landed file: data lines, lines the strict scan would reject, header check.

    Never fails on bad lines.  ``first_bad_line`` is the smallest bad
    ``line_no`` (NULL if none); files with only a header still get a row.
    """
    checked = split_event_lines(lines)
    is_data = F.col("line_no") != 1
    is_bad = is_data & F.col("bad_column").isNotNull()
    return checked.groupBy("file_name").agg(
        F.count_if(is_data).alias("data_lines"),
        F.count_if(is_bad).alias("bad_lines"),
        F.coalesce(
            F.max(F.when(F.col("line_no") == 1, F.col("line") == F.lit(schemas.EVENTS_HEADER))),
            F.lit(False),
        ).alias("header_ok"),
        F.min(F.when(is_bad, F.col("line_no"))).alias("first_bad_line"),
    )


def landing_day(file_name: Column) -> Column:
    """The ``<day>`` of ``raw/events/<day>/…`` as a date (NULL when absent)."""
    day = F.regexp_extract(file_name, r"(?:^|/)raw/events/(\d{4}-\d{2}-\d{2})/", 1)
    return F.when(day != "", F.to_date(day, "yyyy-MM-dd"))
