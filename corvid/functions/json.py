"""JSON parsing helpers built on Spark's VARIANT type.

``from_json`` with a declared schema cannot tell a missing key from a JSON
null, a JSON number from a string, or an object from a truncated line. The
helpers here parse once into a VARIANT and answer those questions exactly;
typed values are then read with a declared type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON whitespace, which may precede the opening brace of an object.
_OBJECT_START = r"^[ \t\n\r]*\{"
# Stands behind the text while it is parsed; it is found again only if nothing else follows the value.
_END = "end of the parsed text"
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse(text: Column) -> Column:
    """Parse JSON text into a VARIANT; null for text that is not one valid JSON value and nothing else."""
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    return F.when(F.try_variant_get(pair, "$[1]", "string") == _END, F.try_variant_get(pair, "$[0]", "variant"))


def with_parsed(rows: DataFrame, text: str, into: str) -> DataFrame:
    """``rows`` with the VARIANT of the text column ``text`` in ``into``, as :func:`parse` gives it.

    The value comes out of a generator, which the optimizer never copies into
    the expressions that read it, so each text is parsed once.
    """
    pair = F.array(F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(f',"{_END}"]'))))
    value = F.transform(
        pair, lambda p: F.when(F.try_variant_get(p, "$[1]", "string") == _END, F.try_variant_get(p, "$[0]", "variant"))
    )
    return rows.select("*", F.explode_outer(value).alias(into))


def is_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` parsed and is a JSON object (not null, array or scalar)."""
    return F.coalesce(parsed.isNotNull() & text.rlike(_OBJECT_START), F.lit(False))


def field(parsed: Column, key: str) -> Column:
    """The raw VARIANT under ``key``: SQL null when absent, a variant null for JSON null."""
    return F.try_variant_get(parsed, f"$.{key}", "variant")


def has_key(parsed: Column, key: str) -> Column:
    """True when the object has ``key``, whatever its value (JSON null included)."""
    return field(parsed, key).isNotNull()


def json_type(value: Column) -> Column:
    """Type name of a VARIANT value: STRING, BOOLEAN, BIGINT, DOUBLE, OBJECT<…>, ARRAY<…>, VOID."""
    return F.schema_of_variant(value)


def present(value: Column) -> Column:
    """The key exists and its value is not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def string_value(value: Column) -> Column:
    """The text when the VARIANT holds a JSON string, else null (numbers are not text)."""
    return F.when(json_type(value) == "STRING", F.try_variant_get(value, "$", "string"))


def boolean_value(value: Column) -> Column:
    """The JSON boolean, else null (0, 1 and text are not booleans)."""
    return F.when(json_type(value) == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))


def integer_value(value: Column, to: str = "bigint") -> Column:
    """The value when it is a JSON integer, else null (1.0 and "1" are not integers)."""
    return F.when(json_type(value).isin(*_INTEGER_TYPES), F.try_variant_get(value, "$", to))


def is_number(value: Column) -> Column:
    t = json_type(value)
    return t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
