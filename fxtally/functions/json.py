"""JSON scalar extraction.

``json_scalar`` follows SQL ``json_value`` semantics: it returns the
text of a scalar member and NULL for a missing key, a JSON null, an
object or an array.  The document is parsed into a VARIANT, which keeps
the exact digits of plain JSON numbers (a JSON parser going through a
double would turn ``12345678901.123456789`` into ``1.2345678901123457E10``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _path(field: str) -> str:
    escaped = field.replace("'", "\\'")
    return f"$['{escaped}']"


def json_value(doc: Column, field: str) -> Column:
    """VARIANT of ``doc``'s top-level member ``field``; NULL if absent or doc is NULL."""
    return F.try_variant_get(F.parse_json(doc), _path(field), "variant")


_NUMERIC_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
_NUMBER_TOKEN = r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"


def _number_as_written(doc: Column, field: str, value: Column) -> Column:
    """The number token written for ``field`` in ``doc``, when it is ``value``.

    A VARIANT keeps a number's value but not its spelling (``2.0`` reads
    back as ``2``).  The first ``"field": <number>`` token in the text that
    parses to the same number is used (a nested member of the same name
    with another value is skipped); NULL when there is none.
    """
    tokens = F.regexp_extract_all(doc, F.lit('"' + field + r'"\s*:\s*' + _NUMBER_TOKEN), F.lit(1))
    target = value.cast("double")
    return F.get(F.filter(tokens, lambda t: t.try_cast("double") == target), 0)


def scalar_text(value: Column, doc: Column | None = None, field: str | None = None) -> Column:
    """Text of a scalar VARIANT; NULL for JSON null, an object or an array.

    With the source ``doc`` and ``field``, a number is given as written in
    the document (``2.0`` stays ``2.0``).
    """
    kind = F.schema_of_variant(value)
    nested = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    text = value.cast("string")
    if doc is not None and field is not None:
        written = _number_as_written(doc, field, value)
        text = F.when(kind.rlike(_NUMERIC_KINDS), F.coalesce(written, text)).otherwise(text)
    return F.when(~nested, text)


def json_scalar(doc: Column, field: str) -> Column:
    """Scalar value of ``doc.field`` as text, like SQL ``json_value``.

    A string gives its characters unchanged, a number its text as written,
    a boolean ``true``/``false``; NULL when ``doc`` is NULL or the member
    is absent, null, an object or an array.  Malformed JSON raises, and so
    does a document that repeats a key, unless the session sets
    ``spark.sql.variant.allowDuplicateKeys``, where the last value counts.
    """
    return scalar_text(json_value(doc, field), doc, field)


def is_valid_json(text: Column) -> Column:
    """True when ``text`` is one JSON document (NULL stays NULL).

    Spark's JSON parser stops after the first complete value and ignores
    what follows, so ``{} x`` would pass a plain parse.  The text must
    therefore parse as the only element of an array and also as the only
    member of an object: trailing text, a second value and a text that closes
    one of the brackets itself each fail at least one of the two.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    elements = F.try_variant_get(wrapped, "$", "array<variant>")
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(text.isNotNull(), F.coalesce((F.size(elements) == 1) & member.isNotNull(), F.lit(False)))


def parse_document(text: Column, what: str) -> Column:
    """VARIANT of a text that is exactly one JSON document; anything else raises.

    NULL raises too.  ``what`` names the text in the error.
    """
    message = F.concat(F.lit(f"{what} is not one JSON document: "), F.coalesce(text, F.lit("NULL")))
    return F.when(is_valid_json(text), F.parse_json(text)).otherwise(F.raise_error(message))
