"""Column expressions over JSON values held as Spark VARIANT.

Bodies and records are parsed once with ``try_parse_json`` and inspected with
the built-in variant functions, so all JSON handling stays inside the JVM and
whole-stage code generation. Parsing also canonicalises a value: object keys
are stored sorted and decimal numbers lose trailing zeros, which makes
``to_json`` of a parsed value a stable text to compare records by.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidelake.config import BLANK_TOKENS, NUMBER_PATTERN

# Kinds a JSON value can arrive as.
KINDS = ("integer", "fraction", "numeric_text", "text", "boolean", "object", "array", "null")


def variant_type(v: Column) -> Column:
    """The variant's own type name, e.g. ``BIGINT``, ``DECIMAL(2,1)``, ``OBJECT<...>``.

    Only the leading word is kept, so nested objects cost a short string.
    """
    return F.schema_of_variant(v)


# Types of whole numbers; decimals without a fraction are too large for a BIGINT, as shorter ones were written with a point.
_INTEGERS = ("BIGINT", "INT", "SMALLINT", "TINYINT", *(f"DECIMAL({digits},0)" for digits in range(19, 39)))


def kind_of_type(t: Column, string_kind: Column | str = "text") -> Column:
    """One of :data:`KINDS` for the name of a variant's type; null for a missing value.

    ``t`` is best a column of its own, as finding a variant's type costs more than comparing its name. Integers parse as
    BIGINT; any number with a fraction or exponent parses as DECIMAL or DOUBLE.
    """
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(t == "STRING", string_kind)
        .when(t.isin(*_INTEGERS), "integer")
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), "fraction")
        .when(t == "VOID", "null")
        .when(t == "BOOLEAN", "boolean")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise("text")
    )


def json_kind(v: Column, numeric_text: bool = True) -> Column:
    """One of :data:`KINDS` for a variant value; SQL NULL for a missing value.

    With ``numeric_text=False`` every string is ``text``, which spares a pattern test per string where the two need not be
    told apart.
    """
    text = F.when(is_number_text(F.try_variant_get(v, "$", "string")), "numeric_text").otherwise("text")
    return kind_of_type(variant_type(v), text if numeric_text else "text")


def is_number_text(s: Column) -> Column:
    """Whether a text, with surrounding spaces trimmed, is a plain decimal number."""
    return F.coalesce(F.trim(s).rlike(NUMBER_PATTERN), F.lit(False))


def number_from_text(s: Column) -> Column:
    """Parse a plain decimal number written as text; anything else gives null."""
    return F.when(is_number_text(s), F.trim(s).try_cast("double"))


def coerce_number(v: Column) -> Column:
    """A variant value as double: JSON numbers as they are, numeric text parsed, else null."""
    t = variant_type(v)
    is_num = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return (
        F.when(is_num, F.try_variant_get(v, "$", "double"))
        .when(t == "STRING", number_from_text(F.try_variant_get(v, "$", "string")))
    )


def normalized_text(v: Column) -> Column:
    """A variant value as stored text: '' for missing, JSON null or a blank token;
    strings exactly as received; anything else as its JSON text."""
    t = variant_type(v)
    s = F.try_variant_get(v, "$", "string")
    return (
        F.when(v.isNull() | (t == "VOID"), F.lit(""))
        .when(t == "STRING", F.when(s.isin(*BLANK_TOKENS), F.lit("")).otherwise(s))
        .otherwise(F.to_json(v))
    )


def as_long(v: Column) -> Column:
    return F.try_variant_get(v, "$", "bigint")


def as_bool(v: Column) -> Column:
    return F.try_variant_get(v, "$", "boolean")


def as_double(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def string_or_null(v: Column) -> Column:
    """The value if it is a JSON string, else null."""
    return F.when(variant_type(v) == "STRING", F.try_variant_get(v, "$", "string"))


def object_fields(v: Column) -> Column:
    """A JSON object as ``map<string, variant>``; null when the value is not an object.

    The conversion itself fails (to null) for arrays, scalars and JSON null,
    so no type test is needed; rendering a whole record's type would cost
    more than reading it.
    """
    return F.try_variant_get(v, "$", "map<string,variant>")


def canonical_json(v: Column) -> Column:
    """Text that is equal for JSON values equal as parsed JSON.

    The variant encoding sorts object keys, drops spacing, and stores
    ``1``, ``1.0`` and ``1.50`` by value, so ``to_json`` of the parsed value
    is canonical. Numbers written with an exponent parse as doubles and
    render as doubles (``1e3`` as ``1000.0``).
    """
    return F.to_json(v)
