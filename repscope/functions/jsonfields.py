"""Reading loosely typed JSON fields with exact rules.

A text is parsed as one JSON object, whole: anything else, text after the object
included, makes it null. Each wanted field becomes a Spark VARIANT (the last one of
repeated keys) and is then read by its JSON type: strings as they are, numbers as
their decimal text, and anything else as null. All of this stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = ("BIGINT", "DOUBLE", "FLOAT")


def utf8_text(raw: Column) -> Column:
    """Bytes as a string, or null if they are not valid UTF-8."""
    return F.try_validate_utf8(raw.cast("string"))


def parse_fields(text: Column, *names: str) -> Column:
    """The named fields of a JSON object as a struct of VARIANTs, null if ``text`` isn't one object.

    A parser stops after the first complete value and would not see what follows it. So the
    text is read as the first of two elements of an array. The second one holds the text's
    own hash: a text that closes the array itself cannot name it.
    """
    own = F.xxhash64(text).cast("string")
    schema = f"ARRAY<STRUCT<{', '.join(f'{name}: VARIANT' for name in names)}, `#end`: STRING>>"
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(',{"#end":"'), own, F.lit('"}]')), schema,
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when((F.size(parsed) == 2) & (F.get(parsed, F.lit(1))["#end"] == own), F.get(parsed, F.lit(0)))


def json_type(v: Column, name: str) -> Column:
    """Spark's type name of the field's JSON value ('STRING', 'BIGINT', 'OBJECT<...>', ...)."""
    return F.schema_of_variant(v[name])


def string_field(v: Column, name: str) -> Column:
    """The field when it is a JSON string, else null."""
    return F.when(json_type(v, name) == "STRING", F.try_variant_get(v[name], "$", "string"))


def text_field(v: Column, name: str) -> Column:
    """The field as text: a string as is, a number as its decimal text, else null."""
    t = json_type(v, name)
    is_textual = (t == "STRING") | t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")
    return F.when(is_textual, F.try_variant_get(v[name], "$", "string"))


def integer_field(v: Column, name: str) -> Column:
    """The field when it is a JSON integer, else null."""
    return F.when(json_type(v, name) == "BIGINT", F.try_variant_get(v[name], "$", "bigint"))
