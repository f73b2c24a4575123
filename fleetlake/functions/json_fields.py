"""Strict, permissive JSON decoding of log payloads as Column expressions.

A payload is parsed once into a VARIANT.  Every field is then read by its exact,
case-sensitive name and kept only when its JSON type is the declared one:
strings must be JSON strings (a number is not turned into text), numbers must be
JSON numbers (a quoted number is not a number), locations must be arrays of
exactly two numbers.  Anything else is NULL; nothing raises.  All of this stays
inside Spark's expression engine, so decoding runs in the scan's stage with no
Python and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names (as schema_of_variant prints them) that count as JSON numbers.
_NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))$"
_NUMBER_ARRAY = r"^ARRAY<(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))>$"
# ISO-8601 date-time with optional fraction and optional zone (Z or +hh:mm / -hh:mm).
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"


def payload_text(value: Column) -> Column:
    """Message bytes as UTF-8 text."""
    return value.cast("string")


# Text values are limited by nothing but memory; camera images can be long.
_NO_LIMIT = {"maxStringLen": str(2**31 - 1)}


def parse_value(text: Column) -> Column:
    """VARIANT of text that is exactly one JSON value, else NULL.

    The parser stops after the first value and ignores what follows.  So the text
    must be valid both as the only element of an array and as the value of a key:
    whatever closes one bracket early leaves the other one broken.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    named = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "variant", _NO_LIMIT)
    # spark_partition_id() is non-deterministic, which stops Catalyst from pushing
    # filters on decoded fields below this projection; otherwise every pushed
    # predicate would re-parse the text once per reference.
    barrier = F.spark_partition_id() >= 0
    return F.when(alone & barrier, F.try_variant_get(named, "$.v", "variant"))


def parse_object(text: Column) -> Column:
    """VARIANT of the payload when it is one JSON object and nothing else, else NULL.

    Malformed or truncated text, scalars, ``null`` and arrays all give NULL, and so
    does an object with a repeated key, whose meaning is not defined.
    """
    return F.when(text.rlike(r"^\s*\{"), parse_value(text))


def _field(obj: Column, name: str) -> Column:
    return F.try_variant_get(obj, f"$.{name}", "variant")


def _vtype(obj: Column, name: str) -> Column:
    return F.schema_of_variant(_field(obj, name))


def has_field(obj: Column, name: str) -> Column:
    """True when the object has a key with exactly this name (its value may be null)."""
    return _field(obj, name).isNotNull()


def string_field(obj: Column, name: str) -> Column:
    return F.when(_vtype(obj, name) == "STRING", F.try_variant_get(obj, f"$.{name}", "string"))


def number_field(obj: Column, name: str) -> Column:
    return F.when(_vtype(obj, name).rlike(_NUMBER_TYPES), F.try_variant_get(obj, f"$.{name}", "double"))


def integer_field(obj: Column, name: str) -> Column:
    return F.when(_vtype(obj, name).isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
                  F.try_variant_get(obj, f"$.{name}", "int"))


def parse_iso_timestamp(text: Column) -> Column:
    """ISO-8601 text to TIMESTAMP; zone-less text is UTC; anything else NULL."""
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_TIMESTAMP), zoned.try_cast("timestamp"))


def timestamp_field(obj: Column, name: str) -> Column:
    return parse_iso_timestamp(string_field(obj, name))


def location_from_variant(loc: Column) -> Column:
    """STRUCT<latitude, longitude> for an array of exactly two numbers, else NULL."""
    arr = F.try_variant_get(loc, "$", "array<double>")
    ok = F.schema_of_variant(loc).rlike(_NUMBER_ARRAY) & (F.size(arr) == 2) & arr[0].isNotNull() & arr[1].isNotNull()
    return F.when(ok, F.struct(arr[0].alias("latitude"), arr[1].alias("longitude")))


def location_field(obj: Column, name: str = "location") -> Column:
    return location_from_variant(_field(obj, name))


_READERS = {
    "string": string_field,
    "number": number_field,
    "integer": integer_field,
    "timestamp": timestamp_field,
    "location": location_field,
}


def read_field(obj: Column, name: str, kind: str) -> Column:
    """Decode one declared field of a parsed object by its kind."""
    return _READERS[kind](obj, name).alias(name)


def field_is_mistyped(obj: Column, name: str, kind: str) -> Column:
    """True when the field is present and not null but would decode to NULL."""
    present = has_field(obj, name) & (_vtype(obj, name) != "VOID")
    return present & _READERS[kind](obj, name).isNull()
