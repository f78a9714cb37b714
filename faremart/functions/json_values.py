"""Two ways to parse JSON against a schema: one fast and strict, the other lenient.

`from_json` parses in one pass and skips fields outside the schema, but one invalid element would
null its whole array, so `parse_json_strict` accepts or rejects the entire record. A cast from
VARIANT keeps the other elements, but coerces too freely ("12" to 12, 1.5 to 1). So
`extract_typed_value` casts only objects, arrays and strings, then validates numbers and booleans
individually.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# Both parsers stop after the first value, and reach this sentinel only if the input has no trailing
# content. It is randomized so that the input cannot spoof it.
_END_SENTINEL = f"end of text {uuid4().hex}"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_strict(text: Column | str, schema: StructType) -> Column:
    """Parse JSON with `schema`; null unless it is one complete object with no type mismatches."""
    element_schema = StructType([*schema, StructField(_END_SENTINEL, BooleanType())])
    envelope_schema = (
        StructType()
        .add("values", ArrayType(element_schema))
        .add("flawed", StringType())
    )
    wrapped_json = F.concat(
        F.lit('{"values":['), text, F.lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = (
            F.isnull(parsed["flawed"]) & F.get(parsed["values"], 1)[_END_SENTINEL]
        )
        return F.when(
            is_valid, F.get(parsed["values"], 0).dropFields(f"`{_END_SENTINEL}`")
        )

    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "flawed"}
    return _bind_once(unwrap, F.from_json(wrapped_json, envelope_schema, options))


def parse_variant(text: Column | str) -> Column:
    """Parse the text as VARIANT; null unless it is one complete JSON value."""

    def unwrap(parsed: Column) -> Column:
        is_complete = F.try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL
        return F.when(is_complete, F.try_variant_get(parsed, "$[0]", "variant"))

    wrapped_json = F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    return _bind_once(unwrap, F.try_parse_json(wrapped_json))


def _bind_once(function: Callable[[Column], Column], value: Column) -> Column:
    """Return `function(value)`, evaluating `value` once no matter how often it is referenced."""
    return F.transform(F.array(value), function)[0]


def extract_typed_value(variant_column: str, path: str, data_type: DataType) -> Column:
    """Extract `path` from a VARIANT column as `data_type`; missing or mistyped values are null."""
    extract_sql = f"try_variant_get(`{variant_column}`, '{path}', '{_to_variant_leaf_type(data_type).simpleString()}')"
    return F.expr(_build_strict_cast_sql(extract_sql, data_type))


def _to_variant_leaf_type(data_type: DataType) -> DataType:
    """Return `data_type` with its numeric and boolean leaf types replaced by VARIANT."""
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _to_variant_leaf_type(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_variant_leaf_type(data_type.elementType))
    return data_type if isinstance(data_type, StringType) else VariantType()


def _build_strict_cast_sql(value_sql: str, data_type: DataType) -> str:
    """Build the SQL expression that strictly casts a value's VARIANT leaves to match `data_type`."""
    if _to_variant_leaf_type(data_type) == data_type:
        return value_sql
    if isinstance(data_type, StructType):
        fields = [
            f"'{f.name}', "
            + _build_strict_cast_sql(f"{value_sql}.`{f.name}`", f.dataType)
            for f in data_type
        ]
        return f"if({value_sql} IS NULL, NULL, named_struct({', '.join(fields)}))"
    if isinstance(data_type, ArrayType):
        return f"transform({value_sql}, element -> {_build_strict_cast_sql('element', data_type.elementType)})"
    # to_json keeps strings quoted, so only actual numbers and booleans are converted.
    if isinstance(data_type, BooleanType):
        return f"CASE to_json({value_sql}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    return f"try_cast(to_json({value_sql}) AS {data_type.simpleString()})"
