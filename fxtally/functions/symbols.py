"""Currency symbol normalization."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark import cloudpickle

# Ship this module's functions to Python workers by value, so executors
# need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Symbols the exporter spells differently from the rates service.
DEFAULT_SYMBOL_ALIASES: Mapping[str, str] = {"USDC.E": "USDCE"}


def normalize_symbol(raw: Column, aliases: Mapping[str, str] = DEFAULT_SYMBOL_ALIASES) -> Column:
    """Map exact aliases to the rated spelling; other values and NULL pass through.

    Matching is exact: no trimming, case or Unicode folding.
    """
    expr = None
    for alias, target in aliases.items():
        expr = (F.when(raw == alias, F.lit(target)) if expr is None
                else expr.when(raw == alias, F.lit(target)))
    return raw if expr is None else expr.otherwise(raw)


def fold_text(value: str | None) -> str | None:
    """Unicode NFKC form, trimmed of white space and upper-cased."""
    if value is None:
        return None
    return unicodedata.normalize("NFKC", value).strip().upper()


@F.pandas_udf(StringType())
def _fold(text: pd.Series) -> pd.Series:
    return text.map(fold_text)


def folded_symbol(raw: Column, aliases: Mapping[str, str] = DEFAULT_SYMBOL_ALIASES) -> Column:
    """Loose spelling of a symbol: NFKC, trimmed, upper-cased, then aliased.

    ``' SFL'``, ``'sfl'`` and full-width ``'ＳＦＬ'`` all fold to ``'SFL'``.
    Spark has no Unicode normalization, so this uses a vectorized Python
    UDF: apply it to distinct symbols, not to every event.
    """
    return normalize_symbol(_fold(raw), aliases)
