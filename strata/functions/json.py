"""Typed access to JSON values held as Spark variants.

``parse_json`` keeps each JSON value's own type (integer, decimal, double,
string, boolean, object, array, null), so a field can be accepted only when its
JSON type fits the declared column type, instead of being coerced from text.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)


def json_kind(v: Column) -> Column:
    """Upper-case variant type name: BIGINT, DECIMAL(p,s), DOUBLE, STRING, OBJECT<...>."""
    return F.schema_of_variant(v)


def field(v: Column, name: str) -> Column:
    """A top-level field of a JSON object as a variant; null when missing or not an object."""
    return F.try_variant_get(v, f"$['{name}']", "variant")


def is_json_number(v: Column) -> Column:
    k = json_kind(v)
    return (k == "BIGINT") | k.startswith("DECIMAL") | (k == "DOUBLE") | (k == "FLOAT")


def typed(v: Column, dtype: DataType) -> Column:
    """The JSON value ``v`` as ``dtype`` when its JSON type fits, else null.

    Integer literals in range fit int and bigint; any number fits double; true and
    false fit boolean.
    """
    k = json_kind(v)
    if isinstance(dtype, (IntegerType, LongType)):
        return F.when(k == "BIGINT", F.try_variant_get(v, "$", dtype.simpleString()))
    if isinstance(dtype, DoubleType):
        return F.when(is_json_number(v), F.try_variant_get(v, "$", "double"))
    if isinstance(dtype, BooleanType):
        return F.when(k == "BOOLEAN", F.variant_get(v, "$", "boolean"))
    raise TypeError(f"unsupported declared type {dtype}")


def epoch_ms_number(v: Column) -> Column:
    """A JSON number read as epoch milliseconds, fractions rounded down; else null."""
    return F.when(is_json_number(v), F.floor(F.try_variant_get(v, "$", "double")).cast("long"))


_WS = " \t\n\r"


def _skip(s: str, i: int) -> int:
    n = len(s)
    while i < n and s[i] in _WS:
        i += 1
    return i


def _no_constant(name: str):
    """NaN and Infinity, which Python reads, are not JSON."""
    raise ValueError(name)


class _Decoder(json.JSONDecoder):
    """A strict decoder that can be shipped to Python workers."""

    def __init__(self):
        super().__init__(parse_constant=_no_constant)

    def __reduce__(self):
        return type(self), ()


_DECODER = _Decoder()


def split_array_text(body: str) -> tuple[str, list[str] | None]:
    """Classify a body and cut a JSON array into its elements' original text.

    Returns (kind, elements): kind is ok, empty, not_array or unparseable; the
    elements are exact substrings of the body, so numbers keep their written
    form (``2.0`` stays a fraction) for later typing and inference.
    """
    s = body
    i = _skip(s, 0)
    if i == len(s):
        return "unparseable", None
    if s[i] != "[":
        try:
            json.loads(s, parse_constant=_no_constant)
        except ValueError:
            return "unparseable", None
        return "not_array", None
    i = _skip(s, i + 1)
    if i < len(s) and s[i] == "]":
        return ("empty", []) if _skip(s, i + 1) == len(s) else ("unparseable", None)
    elements: list[str] = []
    while True:
        try:
            _, end = _DECODER.raw_decode(s, i)
        except ValueError:
            return "unparseable", None
        elements.append(s[i:end])
        i = _skip(s, end)
        if i < len(s) and s[i] == ",":
            i = _skip(s, i + 1)
            continue
        if i < len(s) and s[i] == "]" and _skip(s, i + 1) == len(s):
            return "ok", elements
        return "unparseable", None


SPLIT_RESULT = StructType(
    [
        StructField("kind", StringType()),
        StructField("elements", ArrayType(StringType())),
        StructField("written", ArrayType(MapType(StringType(), StringType()))),
    ]
)


def split_json_array(body: Column, texts: Sequence[str] = ()) -> Column:
    """:func:`split_array_text` over a column of response bodies; null for null.

    ``written`` has, for each element, its :func:`odd_texts` for the fields ``texts``. A
    body can be long, so it goes to Python without Arrow, whose batches hold thousands of
    rows. It counts as not deterministic, or Spark would cut each body again for every
    filter on the result.
    """
    names = list(texts)

    def split(text):
        if text is None:
            return None
        kind, elements = split_array_text(text)
        return kind, elements, [odd_texts(e, names) for e in elements or ()] if names else None

    return F.udf(split, SPLIT_RESULT, useArrow=False).asNondeterministic()(body)


def value_texts(record: str) -> dict[str, str]:
    """The text of every field of a JSON object that is no string, as written but for white space outside strings."""
    import re

    texts, i = {}, _skip(record, 0) + 1
    while i < len(record) and record[i := _skip(record, i)] != "}":
        key, i = _DECODER.raw_decode(record, i)
        start = _skip(record, _skip(record, i) + 1)
        _, i = _DECODER.raw_decode(record, start)
        if record[start] != '"':
            texts[key] = re.sub(r'("(?:[^"\\]|\\.)*")|\s+', lambda m: m[1] or "", record[start:i])
        i = _skip(record, i)
        i += record[i] == ","
    return texts


def odd_texts(record: str, names: Sequence[str]) -> dict[str, str] | None:
    """:func:`value_texts` of an object where one of ``names`` is a number, object or array; else None."""
    value = _DECODER.decode(record)
    if isinstance(value, dict) and not all(isinstance(value.get(n), (str, bool, type(None))) for n in names):
        return value_texts(record)
    return None


@F.udf(MapType(StringType(), StringType()), useArrow=False)
def original_texts(record):
    """:func:`value_texts` over a column of records; null for null.

    Few records need it, so its workers stay small: they load neither pandas nor Arrow.
    """
    return None if record is None else value_texts(record)


def texts_as_written(record: Column, value: Column, names: list[str]) -> Column:
    """Texts of a record's fields by name, for records where one of ``names`` is a number, object or array.

    Reading such a value as text would write numbers anew (1.50 as 1.5). Other
    records give null, and cost no Python work.
    """
    odd = F.lit(False)
    for name in names:
        odd = odd | F.coalesce(~json_kind(field(value, name)).isin("STRING", "BOOLEAN", "VOID"), F.lit(False))
    return original_texts(F.when(odd, record))


def _objects(body: str, i: int) -> list[str | None]:
    """The elements of the array that begins at ``i`` up to its end or first error; null for one that is no object."""
    found, i = [], _skip(body, i + 1)
    while i < len(body) and body[i] != "]":
        try:
            _, end = _DECODER.raw_decode(body, i)
        except ValueError:
            break
        found.append(body[i:end] if body[i] == "{" else None)
        i = _skip(body, end)
        if i == len(body) or body[i] != ",":
            break
        i = _skip(body, i + 1)
    return found


def _member_starts(body: str, i: int) -> list[int]:
    """Where the member values of the valid JSON object at ``i`` begin."""
    starts, i = [], _skip(body, i + 1)
    while body[i] != "}":
        _, i = _DECODER.raw_decode(body, i)
        starts.append(_skip(body, _skip(body, i) + 1))
        _, i = _DECODER.raw_decode(body, starts[-1])
        i = _skip(body, i)
        i = _skip(body, i + 1) if body[i] == "," else i
    return starts


def lost_objects(body: str) -> list[str | None]:
    """Records of a body that is no whole JSON array: one that is cut off or broken, or wrapped in an object.

    A broken array gives its elements up to the error. An object gives those of its
    only array. Elements keep their place in the list; those that are no object are null.
    """
    kind, _ = split_array_text(body)
    start = _skip(body, 0)
    if kind == "unparseable" and body.startswith("[", start):
        return _objects(body, start)
    if kind == "not_array" and body.startswith("{", start):
        arrays = [i for i in _member_starts(body, start) if body[i] == "["]
        return _objects(body, arrays[0]) if len(arrays) == 1 else []
    return []


@F.udf(ArrayType(StringType()), useArrow=False)
def find_lost_objects(body):
    """:func:`lost_objects` over a column of bodies; null for null."""
    return None if body is None else lost_objects(body)


find_lost_objects = find_lost_objects.asNondeterministic()
