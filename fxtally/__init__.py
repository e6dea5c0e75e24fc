"""fxtally: daily USD volume of multi-currency marketplace events, on Spark.

The library turns landed marketplace events and daily exchange rates into
per-day, per-project transaction counts and USD volume. Everything is a
lazy DataFrame transformation, so the same code runs on a laptop and on a
cluster; I/O lives at the edges in :mod:`fxtally.sources`.

Sub-packages
------------
functions   Column -> Column helpers (JSON scalars, exact amounts, days).
sources     Readers and writers: CSV/NDJSON landings, rate responses,
            the rates service, catalog tables.
operators   DataFrame -> DataFrame building blocks (aggregates, joins,
            profiles and audits).
plans       End-to-end jobs composed from the operators.
streaming   Incremental maintenance of the daily volume table.
"""

__version__ = "0.1.0"
