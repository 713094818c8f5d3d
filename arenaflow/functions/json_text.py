"""Strict reading of JSON text: exactly one object, fields only from values of their own type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenaflow.functions.columns import with_evaluated_once

_CORRUPT = "_corrupt_record"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_OPTIONS = _STRICT | {"columnNameOfCorruptRecord": _CORRUPT}


def _typed(parsed: Column, field: T.StructField) -> Column:
    value = parsed[field.name]
    if isinstance(field.dataType, T.StringType):
        value = F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))
    elif isinstance(field.dataType, T.DoubleType):
        value = F.when(F.abs(value) < float("inf"), value)
    return value.alias(field.name)


def with_json_object(df: DataFrame, text: Column, schema: T.StructType, fields: str, is_object: str) -> DataFrame:
    """``df`` with the struct ``fields`` read from JSON ``text`` and whether the text ``is_object``.

    True only for valid UTF-8 that holds one JSON object and nothing after it. A field that is
    absent or of another JSON type is NULL while the others stay; numbers are not taken for text,
    nor text for numbers that are not finite. The parser stops after the first value, so the text is
    also counted as an element of an array.
    """
    read = [T.StructField(f.name, T.VariantType()) if isinstance(f.dataType, T.StringType) else f for f in schema.fields]
    parsed = F.from_json(text, T.StructType([*read, T.StructField(_CORRUPT, T.StringType())]), _OPTIONS)
    raw = f"{fields}_raw"
    df = with_evaluated_once(df, parsed, raw)
    p = F.col(raw)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    # A wrong type in one field leaves the record corrupt; as a map of texts, any object can be read, also with repeated keys.
    whole = p[_CORRUPT].isNull() | F.from_json(text, "map<string, string>", _STRICT).isNotNull()
    found = F.coalesce(F.is_valid_utf8(text) & p.isNotNull() & alone & whole, F.lit(False))
    return df.withColumns({is_object: found, fields: F.struct(*[_typed(p, f) for f in schema.fields])}).drop(raw)
