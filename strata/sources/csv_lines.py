"""CSV drop files given as lines: (file_name, line_no, line).

A file is its lines in ``line_no`` order; line 1 is its header. Fields are
split at commas outside double quotes, and a doubled quote inside quotes is one
quote. Columns map by each file's own header, so files may order their columns
differently. Parsing is all Spark SQL: a regex walks the fields of a line in a
single pass, and each data line meets its file's header through a join on
``file_name``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

# A part in quotes, quotes doubled inside. The possessive runs need no stack, however
# long a value is.
QUOTED = '"([^"]*+(?:""[^"]*+)*+)"'
# One field, at the line start or right after a comma: parts in quotes and other text
# up to the next comma. A quote that nothing closes is text like any other.
FIELD = f'(?<=^|,)((?:[^",]++|{QUOTED}|")*+)'
INT_TEXT = r"\A-?[0-9]+\z"
DECIMAL_TEXT = r"\A-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?\z"
BOOL_TEXT = r"(?i)\A(?:true|false)\z"


def split_fields(line: Column) -> Column:
    """The fields of a CSV line without the quotes around their parts; an empty field is an empty string."""
    return F.transform(
        F.regexp_extract_all(line, F.lit(FIELD), 1),
        lambda f: F.when(f.contains('"'), F.regexp_replace(F.regexp_replace(f, QUOTED, "$1"), '""', '"')).otherwise(f),
    )


def entity_of(file_name: Column) -> Column:
    """Entity name of a file: the name up to its first dot, or all of it."""
    return F.substring_index(file_name, ".", 1)


def headers(lines: DataFrame) -> DataFrame:
    """Each file's header field names."""
    return lines.where(F.col("line_no") == 1).select(
        "file_name", split_fields(F.col("line")).alias("header")
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines after the header, split into fields."""
    return lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select(
        "file_name", "line_no", split_fields(F.col("line")).alias("fields")
    )


def with_headers(lines: DataFrame) -> DataFrame:
    """Data lines joined with their file's header.

    Headers are one row per file, far fewer than lines; the join is left to
    Spark's planner with adaptive execution, which broadcasts the header side
    when its measured size is small and otherwise shuffles both sides and
    splits skewed files.
    """
    return data_lines(lines).join(headers(lines), "file_name", "inner")


def text_value(fields: Column, header: Column, name: str) -> Column:
    """The text of column ``name`` in a line, by header position; empty is null."""
    idx = F.array_position(header, F.lit(name)).cast("int")
    v = F.when((idx > 0) & (idx <= F.size(fields)), F.element_at(fields, idx))
    return F.nullif(v, F.lit(""))


def converted(text: Column, dtype: DataType) -> Column:
    """Text converted to ``dtype`` when it is in that type's plain text form, else null."""
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, (IntegerType, LongType)):
        return F.when(text.rlike(INT_TEXT), text.try_cast(dtype))
    if isinstance(dtype, DoubleType):
        return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(dtype))
    if isinstance(dtype, BooleanType):
        return F.when(text.rlike(BOOL_TEXT), F.lower(text) == "true")
    raise TypeError(f"unsupported declared type {dtype}")


def typed_rows(lines: DataFrame, schema: StructType, whole: bool = False) -> DataFrame:
    """One row per record: entity, file_name, line_no and the declared fields.

    ``whole`` leaves out lines whose field count differs from their header's.
    """
    joined = with_headers(lines)
    if whole:
        joined = joined.where(F.size("fields") == F.size("header"))
    cols = [entity_of(F.col("file_name")).alias("entity"), "file_name", F.col("line_no").cast("int")]
    cols += [
        converted(text_value(F.col("fields"), F.col("header"), f.name), f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return joined.select(*cols)


def malformed(lines: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their header's."""
    j = with_headers(lines)
    return j.where(F.size("fields") != F.size("header")).select(
        "file_name",
        F.col("line_no").cast("int"),
        F.size("fields").alias("fields"),
        F.size("header").alias("expected"),
    )


def entity_names(lines: DataFrame) -> DataFrame:
    """Per file: its entity name and the number of records it holds."""
    is_record = (F.col("line_no") > 1) & (F.col("line") != "")
    return lines.groupBy("file_name").agg(
        F.count(F.when(is_record, True)).alias("records")
    ).select("file_name", entity_of(F.col("file_name")).alias("entity_name"), "records")


def inferred_types(lines: DataFrame) -> DataFrame:
    """Per header name: the narrowest type all its non-null values fit.

    int, then bigint, then double, then boolean, else string; a column with no
    value is string. Flags are combined with a partial aggregation, so each map
    task forwards one row per column name.
    """
    j = with_headers(lines)
    pairs = j.select(
        F.posexplode("header").alias("pos", "column_name"), "fields"
    ).select(
        "column_name",
        F.nullif(
            F.when(F.col("pos") < F.size("fields"), F.element_at("fields", F.col("pos") + 1)),
            F.lit(""),
        ).alias("v"),
    )
    # Every header name gets a row, even when no line has a value for it.
    names = headers(lines).select(F.explode("header").alias("column_name")).distinct()
    v = F.col("v")
    flags = pairs.where(v.isNotNull()).groupBy("column_name").agg(
        F.bool_and(v.rlike(INT_TEXT) & v.try_cast("int").isNotNull()).alias("is_int"),
        F.bool_and(v.rlike(INT_TEXT) & v.try_cast("long").isNotNull()).alias("is_long"),
        F.bool_and(v.rlike(DECIMAL_TEXT)).alias("is_double"),
        F.bool_and(v.rlike(BOOL_TEXT)).alias("is_bool"),
    )
    kind = (
        F.when(F.col("is_int"), "int")
        .when(F.col("is_long"), "bigint")
        .when(F.col("is_double"), "double")
        .when(F.col("is_bool"), "boolean")
        .otherwise("string")
    )
    return names.join(flags, "column_name", "left").select("column_name", kind.alias("inferred_type"))

