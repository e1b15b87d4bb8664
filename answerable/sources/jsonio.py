"""Strict JSON helpers over Spark's parser.

Payload fields are parsed into ``variant`` values so that a field of the
wrong JSON type yields null instead of being coerced (a number is never read
as a title, a string never as an id).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerable.functions.cleaning import strip_whitespace

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def trimmed(c: Column | str) -> Column:
    return strip_whitespace(F.col(c) if isinstance(c, str) else c)


def parse_sealed(text: Column, fields: str) -> Column:
    """Parse ``text`` once, as the first of two objects in an array; :func:`whole_object` takes it out.

    Spark's parser stops after the first complete value and would accept anything behind
    it.  The second object holds a digest of the text, so the text can neither bring it
    along nor end the array before it.  Keys outside ``fields`` are skipped, repeated ones too.
    """
    sealed = F.concat(F.lit("["), text, F.lit(',{"_seal":"'), F.md5(text), F.lit('"}]'))
    return F.from_json(sealed, f"array<struct<{fields}, _seal string>>", STRICT)


def whole_object(parsed: Column, digest: Column) -> Column:
    """The fields of the text that :func:`parse_sealed` read, null unless it is exactly one JSON object.

    ``digest`` is the text's MD5.
    """
    return F.when((F.size(parsed) == 2) & (F.get(parsed, 1)["_seal"] == digest), F.get(parsed, 0))


def computed_once(df: DataFrame, keep: Iterable[str], *values: Column) -> DataFrame:
    """The ``keep`` columns and the named ``values``, each value computed once per row.

    A filter on a projected column is normally pushed below the projection
    with the column's expression, which then runs twice.  A value that
    ``inline`` generates is an attribute of the plan, so the filter reads it.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*values))))


def variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def typed_string(v: Column) -> Column:
    """The string held by a variant, null for any other JSON type."""
    return F.when(variant_type(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))


def typed_long(v: Column) -> Column:
    """The integer held by a variant, null for any other JSON type."""
    return F.when(variant_type(v).isin(*INTEGER_TYPES), F.variant_get(v, "$", "bigint"))


def typed_number(v: Column) -> Column:
    """The number held by a variant, whole or not, null for any other JSON type."""
    number = variant_type(v).isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | variant_type(v).startswith("DECIMAL")
    return F.when(number, F.variant_get(v, "$", "double"))


def typed_boolean(v: Column) -> Column:
    """The boolean held by a variant, null for any other JSON type."""
    return F.when(variant_type(v) == F.lit("BOOLEAN"), F.variant_get(v, "$", "boolean"))


def typed_string_array(v: Column) -> Column:
    """A JSON array as array<string>; non-string elements become null."""
    elements = F.try_variant_get(v, "$", "array<variant>")
    return F.when(
        variant_type(v).startswith("ARRAY"),
        F.transform(elements, typed_string),
    )


def field(v: Column, name: str) -> Column:
    """The variant at key ``name`` of an object variant (null when absent)."""
    return F.variant_get(v, "$." + name, "variant")
