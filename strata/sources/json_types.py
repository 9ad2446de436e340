"""The table schema that a set of JSON records implies.

Integers give bigint, other numbers double, objects structs with their keys in
order, arrays arrays; null fits any type, and an unfitting mix gives string.
Keys are case-sensitive. While types are merged they are plain values: a type
name, ``{"array": type}``, ``{"struct": {key: type}}``, or None for null alone.
``wide`` is an integer beyond 64 bits: a bigint by its form, text where it is stored.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

SCALARS = {"boolean": BooleanType(), "bigint": LongType(), "double": DoubleType(), "string": StringType()}
NAMES = {bool: "boolean", int: "bigint", float: "double", str: "string", type(None): None}


def implied_type(value):
    """The type of one parsed JSON value."""
    if isinstance(value, dict):
        return {"struct": {k: implied_type(v) for k, v in value.items()}}
    if isinstance(value, list):
        element = None
        for v in value:
            element = merged_type(element, implied_type(v))
        return {"array": element}
    if type(value) is int and not -(2**63) <= value < 2**63:
        return "wide"
    return NAMES[type(value)]


def merged_type(a, b):
    """The narrowest type that holds the values of both."""
    if a == b or b is None:
        return a
    if a is None:
        return b
    if isinstance(a, dict) and isinstance(b, dict) and a.keys() == b.keys():
        if "array" in a:
            return {"array": merged_type(a["array"], b["array"])}
        x, y = a["struct"], b["struct"]
        return {"struct": {k: merged_type(x.get(k), y.get(k)) for k in x.keys() | y.keys()}}
    if not all(isinstance(t, str) and t in ("bigint", "wide", "double") for t in (a, b)):
        return "string"
    return "double" if "double" in (a, b) else "wide"


def data_type(implied, landed: bool = False) -> DataType:
    """The Spark type; with ``landed``, one that holds every value."""
    if isinstance(implied, dict):
        if "array" in implied:
            return ArrayType(data_type(implied["array"], landed))
        return StructType([StructField(k, data_type(t, landed)) for k, t in sorted(implied["struct"].items())])
    if implied == "wide":
        return StringType() if landed else LongType()
    return SCALARS[implied or "string"]


def implied_schema(records: DataFrame, column: str = "record", landed: bool = False) -> StructType:
    """The schema of all JSON objects in ``column``, fields in order of name.

    Equal records by type meet first; then the types of a key meet in one group, whose
    size is the number of different types, not of records.
    """

    @F.udf("string", useArrow=False)
    def shape(record: str) -> str | None:
        value = json.loads(record)
        if not isinstance(value, dict):
            return None
        return json.dumps({k: json.dumps(implied_type(v), sort_keys=True) for k, v in value.items()}, sort_keys=True)

    @F.udf("string", useArrow=False)
    def merge(types: list[str]) -> str:
        whole = None
        for t in types:
            whole = merged_type(whole, json.loads(t))
        return json.dumps(whole)

    shapes = records.select(shape(column).alias("shape")).distinct()
    types = shapes.select(F.explode(F.from_json("shape", "map<string, string>")).alias("key", "type")).distinct()
    found = types.groupBy("key").agg(F.collect_list("type").alias("types")).select("key", merge("types").alias("type")).collect()
    return StructType([StructField(r.key, data_type(json.loads(r.type), landed)) for r in sorted(found)])


def storable(kind: DataType) -> DataType:
    """``kind`` as Parquet and case-insensitive readers can hold it.

    A struct without fields, or with fields that differ only in case, becomes
    a string, the value's JSON text.
    """
    if isinstance(kind, ArrayType):
        return ArrayType(storable(kind.elementType))
    if isinstance(kind, StructType):
        if not kind.fields or len({n.lower() for n in kind.names}) < len(kind.names):
            return StringType()
        return StructType([StructField(f.name, storable(f.dataType)) for f in kind])
    return kind


def column_names(keys: list[str]) -> list[str]:
    """A column name for each key, unique whatever the case.

    Of keys that differ only in case, the one that is in lower case first keeps its
    name; the others get ``_2``, ``_3`` and so on.
    """
    names, taken = {}, set()
    for key in sorted(keys, key=lambda k: (k.lower(), k.swapcase())):
        name, n = key, 1
        while name.lower() in taken or (n > 1 and name in keys):
            n += 1
            name = f"{key}_{n}"
        taken.add(name.lower())
        names[key] = name
    return [names[k] for k in keys]
