"""Strict, JVM-side readers for JSON text.

Change events and posting requests arrive as JSON text whose leaves may be
numbers, quoted numbers, floats, over-long integers or the wrong type.
Spark's ``from_json`` with string leaves cannot tell ``500`` from ``"500"``
and accepts ``" 5"`` after a cast, so documents are parsed once into
``VARIANT`` leaves and each leaf is checked by its JSON type.  Everything
here is a plain ``Column`` expression, so it runs inside whole-stage
codegen with no Python in the row path.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict JSON: single quotes, NaN/Infinity and other lenient forms are
# rejected so that only real JSON objects count as readable.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
}

_INTEGRAL = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


#: A field name that no given text can hold, as it is drawn anew in each process.
_END = f"_{uuid4().hex}"


def parse_object(text: Column, fields: list[str] | str) -> Column:
    """Parse JSON text that should be one object; :func:`only_object` reads the result.

    ``fields`` are top-level fields to read as VARIANT, or the DDL of a struct's fields; the parser skips all others.  Callers that
    use the result more than once store it first, so each text is parsed once.

    A JSON reader stops at the end of the first object and so overlooks text after it.  The text is
    therefore parsed as the first item of an array, followed by an item that only this module can name.
    """
    own = fields if isinstance(fields, str) else ", ".join(f"`{name}` VARIANT" for name in fields)
    item = ", ".join(filter(None, [own, f"`{_END}` BOOLEAN"]))
    return F.from_json(
        F.concat(F.lit(f'{{"{_END}":['), text, F.lit(f',{{"{_END}":true}}]}}')),
        f"`{_END}` ARRAY<STRUCT<{item}>>, `_corrupt` STRING",
        STRICT_JSON,
    )


def only_object(parsed: Column) -> Column:
    """The object that :func:`parse_object` read; NULL unless the text was exactly one complete object that fits the fields.

    Text that ends the array early, goes on after the object or breaks off leaves another number of items or a broken whole.
    """
    items = parsed[_END]
    whole = parsed["_corrupt"].isNull() & (F.size(items) == 2) & F.get(items, F.lit(1))[_END]
    return F.when(whole, F.get(items, F.lit(0)))


def as_object(value: Column, fields: list[str]) -> Column:
    """View a VARIANT as a struct of VARIANT fields; NULL unless it is an object."""
    ddl = ", ".join(f"`{name}` VARIANT" for name in fields)
    return F.try_variant_get(value, "$", f"struct<{ddl}>")


def json_type(value: Column) -> Column:
    """The JSON type name of a scalar VARIANT (``STRING``, ``BIGINT``, ``VOID``...)."""
    return F.schema_of_variant(value)


def json_text(value: Column) -> Column:
    """The string held by a VARIANT, or NULL when it is missing or not text."""
    return F.when(json_type(value) == "STRING", F.variant_get(value, "$", "string"))


def json_long(value: Column, kind: Column | None = None) -> Column:
    """A 64-bit integer from a JSON integer or a string of optional sign and digits.

    Floats (``12.9``, ``5.0``), padded strings (``" 5"``), words and values
    beyond 64 bits give NULL.  ``kind`` may pass a precomputed
    :func:`json_type` of ``value``.
    """
    kind = json_type(value) if kind is None else kind
    text = F.variant_get(value, "$", "string")
    return (
        F.when(kind.isin(*_INTEGRAL), F.try_variant_get(value, "$", "bigint"))
        .when((kind == "STRING") & text.rlike(_SIGNED_DIGITS), text.try_cast("bigint"))
    )


def json_text_of_kind(value: Column, kind: Column) -> Column:
    """:func:`json_text` with a precomputed :func:`json_type`."""
    return F.when(kind == "STRING", F.variant_get(value, "$", "string"))


def is_iso_timestamp_text(value: Column) -> Column:
    """True when a VARIANT is ISO-8601 date-time text."""
    text = json_text(value)
    return text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?\z")


def iso_timestamp(value: Column) -> Column:
    """Timestamp from ISO-8601 text held in a VARIANT, NULL otherwise."""
    return F.when(is_iso_timestamp_text(value), json_text(value).try_cast("timestamp"))
