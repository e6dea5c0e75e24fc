"""Exact native-currency amounts and their conversion to USD.

Amounts are ``decimal(38,9)`` from text.  Casting to a bare ``decimal``
would mean ``decimal(10,0)`` in Spark and silently round ``0.6`` to ``1``.
Every strict cast and the USD division raise explicitly, so results do
not depend on the session's ANSI setting.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fxtally.schemas import AMOUNT

# Power of ten by which raw on-chain amounts of a symbol are divided.
# MATIC amounts arrive in units of 10^-18.
DEFAULT_SCALE_EXPONENTS: Mapping[str, int] = {"MATIC": 18}

# Sign, digits, optional fraction, optional exponent.
_DECIMAL_TEXT = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+))(?:[eE]([+-]?\d+))?\s*$"


def decimal_cast(text: Column, what: str = "amount") -> Column:
    """Strict cast of decimal text to ``decimal(38,9)``, rounding half away from zero.

    NULL stays NULL; text that is not a decimal number or does not fit
    raises ``CAST_INVALID_INPUT``-like errors instead of giving NULL.
    """
    value = text.try_cast(AMOUNT)
    return F.when(
        text.isNotNull() & value.isNull(),
        F.raise_error(F.concat(F.lit(f"invalid {what} for decimal(38,9): "), text)),
    ).otherwise(value)


def _shifted_text(text: Column, exponent: int) -> Column:
    """Decimal text of ``text / 10**exponent``, written with an exponent so the
    division is exact before the single rounding to nine places."""
    mantissa = F.regexp_extract(text, _DECIMAL_TEXT, 1)
    power = F.regexp_extract(text, _DECIMAL_TEXT, 2)
    power = F.when(power == "", F.lit(0)).otherwise(power.try_cast("int"))
    shifted = F.concat(mantissa, F.lit("e"), (power - F.lit(exponent)).cast("string"))
    # An exponent that is no integer of 32 bits leaves the text, whose cast then fails.
    return F.when(text.rlike(_DECIMAL_TEXT), F.coalesce(shifted, text)).otherwise(text)


def scale_amount(
    text: Column,
    raw_symbol: Column,
    exponents: Mapping[str, int] = DEFAULT_SCALE_EXPONENTS,
) -> Column:
    """Exact ``decimal(38,9)`` amount from text, divided by ``10**e`` for scaled symbols.

    The symbol is tested before any alias is applied.  The scaled value is
    rounded once, half away from zero (``1234567890500000000`` MATIC gives
    ``1.234567891``).
    """
    expr = None
    for symbol, exponent in exponents.items():
        branch = decimal_cast(_shifted_text(text, exponent))
        expr = (F.when(raw_symbol == symbol, branch) if expr is None
                else expr.when(raw_symbol == symbol, branch))
    plain = decimal_cast(text)
    return plain if expr is None else expr.otherwise(plain)


def fraction_digits(text: Column) -> Column:
    """Number of digits after the decimal point in decimal text (0 when none)."""
    frac = F.regexp_extract(text, _DECIMAL_TEXT, 1)
    return F.length(F.regexp_extract(frac, r"\.(\d*)$", 1))


def convert_to_usd(value: Column, rate: Column) -> Column:
    """USD value of a native amount: ``value / rate`` as double.

    A rate is units of currency per one USD.  A NULL term gives NULL; a
    zero rate against a non-NULL value raises instead of giving infinity
    or NULL.
    """
    return F.when(
        value.isNotNull() & (rate == 0),
        F.raise_error(F.lit("division by zero: matched exchange rate is 0")),
    ).otherwise(value.cast("double") / rate)
