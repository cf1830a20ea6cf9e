"""Decoding JSON event payloads with strict member typing.

A member is read only when its JSON type fits the field: 64-bit integer
fields need a JSON integer within range, coordinate fields any JSON number,
and text fields a JSON string.  Anything else reads as NULL, as does every
field of a line that is not a JSON object.  Spark's ``from_json`` already
rejects mistyped numbers per field; text fields are read as ``variant`` so a
number or object in a text field can be told apart from a string.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

from ..schemas import SHOT_FIELDS


def _is_text(t: T.DataType) -> bool:
    return isinstance(t, T.StringType)


def parse_schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    """The ``from_json`` schema: numbers typed, text members as variant."""
    return T.StructType([
        T.StructField(n, T.VariantType() if _is_text(t) else t) for n, t in fields])


#: Member of the closing element that :func:`parse_json` looks for.
_CLOSING = "_closing"


def parse_json(text: Column, schema: T.StructType) -> Column:
    """The members of a text that is exactly one JSON object, else NULL.

    ``from_json`` alone stops at the end of the first value and forgives
    single quotes and NaN.  Here the text stands in an array before a closing
    element: whatever else the text holds either breaks the array or moves
    that element from second place.  The array passes through a one-element
    ``transform`` so that each line is parsed once however often it is read.
    """
    array = F.concat(F.lit("["), text, F.lit(f',{{"{_CLOSING}":true}}]'))
    parsed = F.from_json(array, T.ArrayType(T.StructType([*schema, T.StructField(_CLOSING, T.BooleanType())])), {
        "mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.get(F.transform(F.array(parsed), lambda a: F.when(
        (F.size(a) == 2) & F.get(a, F.lit(1))[_CLOSING], F.get(a, F.lit(0)))), F.lit(0))


def text_member(v: Column) -> Column:
    """A variant member as text when it is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(v) == F.lit("STRING"),
                  F.variant_get(v, "$", "string"))


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one JSON object (empty text is not)."""
    return parse_json(text, T.StructType([])).isNotNull()


def payload_struct(text: Column, fields: list[tuple[str, T.DataType]] = SHOT_FIELDS,
                   with_type: bool = False) -> Column:
    """The parsed payload as one struct column (see :func:`payload_columns`).

    Project it on its own (``select(..., payload_struct(...).alias(...))``)
    and read members in a following ``select``: Spark keeps a non-cheap
    expression that is referenced many times in its own projection, so each
    line is parsed exactly once.
    """
    schema_fields = list(fields)
    if with_type and not any(n == "type" for n, _ in fields):
        schema_fields.append(("type", T.StringType()))
    return parse_json(text, parse_schema(schema_fields))


def with_payload(df, text: Column, fields: list[tuple[str, T.DataType]], keep: list,
                 with_type: bool = False, name: str = "_payload"):
    """``df``'s ``keep`` columns plus the parsed payload struct as ``name``.

    The struct is produced by a one-element ``explode``: filters on decoded
    members cannot be pushed below a generator, so they run after the one
    parse instead of repeating it inside the filter.
    """
    parsed = payload_struct(text, fields, with_type)
    return df.select(*keep, F.explode(F.array(parsed)).alias(name))


def payload_columns(parsed: Column, fields: list[tuple[str, T.DataType]] = SHOT_FIELDS,
                    prefix: str = "", with_type: bool = False) -> dict[str, Column]:
    """Typed member columns of a parsed payload struct, by field name.

    Numbers come straight from the typed parse; text members only when the
    JSON value is a string.  With ``with_type`` the result also holds
    ``msg_type``, the routing type of the event (see :func:`message_type`).
    """
    out = {}
    if with_type:
        out["msg_type"] = message_type(parsed.getField("type")).alias(prefix + "msg_type")
    for name, dtype in fields:
        member = parsed.getField(name)
        col = text_member(member) if _is_text(dtype) else member
        out[name] = col.alias(prefix + name)
    return out


def decode_payload(text: Column, fields: list[tuple[str, T.DataType]] = SHOT_FIELDS,
                   prefix: str = "", with_type: bool = False) -> dict[str, Column]:
    """Columns for ``fields`` decoded from JSON ``text`` with strict typing,
    for use in a single projection.  Lines that are not a JSON object yield
    NULL in every column.  Hot paths use :func:`payload_struct` and
    :func:`payload_columns` in two projections instead."""
    return payload_columns(payload_struct(text, fields, with_type), fields, prefix, with_type)


def message_type(v: Column) -> Column:
    """Routing type of an event: missing or null means SHOT.

    A non-text type yields NULL, so it matches neither SHOT nor RUN_END.
    """
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit("SHOT"))
            .otherwise(text_member(v)))


def utf8_text(binary: Column) -> Column:
    """Binary as text; NULL when the bytes are not valid UTF-8."""
    s = binary.cast("string")
    return F.when(F.is_valid_utf8(s), s)
