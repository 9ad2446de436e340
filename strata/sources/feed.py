"""Feed responses: validation, record extraction, typed parsing and staging.

A feed response is one HTTP request's outcome (status, content type, body).
Usable responses carry a JSON array of message records. Bodies are cut into
records once on the executors; records are the array elements with their
position, kept as their original JSON text so every later step can re-read them
with the JSON types they were sent with.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.functions import json as J
from strata.sources.json_types import column_names, implied_schema, storable

# Python takes a hundred rows at a time; with this many empty ones behind each body, that is ten bodies.
EMPTY_ROWS = 9
VERDICTS = ("http_error", "no_body", "unparseable", "not_array", "empty", "ok")


def spaced_bodies(responses: DataFrame) -> DataFrame:
    """Responses with empty rows in between, whose ``_row`` is above 0.

    They bound what a Python worker holds at once, however many responses a task reads.
    """
    bodies = F.array("body", *[F.lit(None).cast("string")] * EMPTY_ROWS)
    return responses.select(*[c for c in responses.columns if c != "body"], F.posexplode(bodies).alias("_row", "body"))


def parsed_responses(responses: DataFrame, texts: Sequence[str] = ()) -> DataFrame:
    """Each response with its verdict, record texts and record count.

    With ``texts``, names of text fields, ``_written`` holds the texts of records
    that have a number, object or array there.

    Bodies of successful responses are cut into their array elements by a
    small Python tokenizer that keeps each element's original text;
    everything after that (typing, inference, landing) runs in the JVM.
    """
    ok_status = F.col("status_code").between(200, 299)
    parts = J.split_json_array(F.when(ok_status, F.col("body")), texts)
    df = spaced_bodies(responses).withColumn("_parts", parts).where("_row = 0").drop("_row")
    verdict = (
        F.when(~ok_status, "http_error")
        .when(F.col("body").isNull(), "no_body")
        .otherwise(F.col("_parts.kind"))
    )
    df = df.withColumn("verdict", verdict).withColumns({"_elements": F.col("_parts.elements"), "_written": F.col("_parts.written")})
    return df.withColumn(
        "records", F.when(F.col("verdict") == "ok", F.size("_elements")).otherwise(0).cast("int")
    )


def response_verdicts(responses: DataFrame) -> DataFrame:
    """One row per response: response_id, status_code, verdict and record count."""
    return parsed_responses(responses).select(
        "response_id", F.col("status_code").cast("int"), "verdict", "records"
    )


def quarantine(responses: DataFrame) -> DataFrame:
    """Responses that carry no records and are not simply empty, with the reason."""
    return (
        parsed_responses(responses)
        .where(~F.col("verdict").isin("ok", "empty"))
        .select("response_id", F.col("verdict").alias("reason"))
    )


def record_values(responses: DataFrame, texts: Sequence[str] = ()) -> DataFrame:
    """Records with their parsed value (a variant that keeps each JSON type).

    A record that has no single meaning, as one with a key twice, has a null value.
    """
    return records(responses, texts).withColumn("value", F.try_parse_json("record"))


def records(responses: DataFrame, texts: Sequence[str] = ()) -> DataFrame:
    """One row per record: response_id, position and the record's original JSON text.

    With ``texts``, names of text fields, also ``written`` as :func:`typed_records` needs it.
    """
    usable = parsed_responses(responses, texts).where(F.col("verdict") == "ok")
    position = F.col("position").cast("int")
    if not texts:
        found = usable.select("response_id", F.posexplode("_elements").alias("position", "record"))
        return found.select("response_id", position, "record")
    both = F.arrays_zip(F.col("_elements").alias("record"), F.col("_written").alias("written"))
    found = usable.select("response_id", F.posexplode(both).alias("position", "r"))
    return found.select("response_id", position, F.col("r.record"), F.col("r.written"))


def lost_record_values(responses: DataFrame) -> DataFrame:
    """Like :func:`record_values`, for successful responses whose array is cut off or wrapped in an object."""
    answered = spaced_bodies(responses.where(F.col("status_code").between(200, 299)))
    lost = answered.select("response_id", J.find_lost_objects("body").alias("lost"))
    found = lost.select("response_id", F.posexplode("lost").alias("position", "record"))
    return found.where(F.col("record").isNotNull()).withColumn("value", F.try_parse_json("record"))


def typed_records(
    values: DataFrame, schema: StructType, keep: Sequence[str] = ("response_id", "position")
) -> DataFrame:
    """Records parsed against a declared schema, field by exact key name.

    A field keeps its value only when the JSON type fits the declared type;
    otherwise, and when the key is missing or null, it is null. Extra keys are
    dropped and the other fields of the record are kept. Texts of values that are no
    string come from the column ``written`` if there is one.
    """
    v = F.col("value")
    texts = StructType([f for f in schema.fields if isinstance(f.dataType, StringType)])
    written = F.col("written") if "written" in values.columns else J.texts_as_written(F.col("record"), v, texts.names)
    cols = [
        F.when(v.isNotNull(), F.from_json("record", texts)).alias("_texts"),
        written.alias("_written"),
        *[F.col(c) for c in keep],
    ]
    cols += [
        J.typed(J.field(v, f.name), f.dataType).alias(f.name)
        for f in schema.fields
        if not isinstance(f.dataType, StringType)
    ]

    def text(name: str) -> Column:
        return F.when(F.col(f"_texts.{name}").isNotNull(), F.coalesce(F.col("_written")[name], F.col(f"_texts.{name}")))

    typed = [(text(f.name) if f.name in texts.names else F.col(f.name)).alias(f.name) for f in schema.fields]
    return values.select(*cols).select(*keep, *typed)


def typed_messages(
    responses: DataFrame, schema: StructType, keep: Sequence[str] = ("response_id", "position")
) -> DataFrame:
    """:func:`typed_records` of all usable responses; each body goes to Python once."""
    texts = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
    return typed_records(record_values(responses, texts), schema, keep)


def field_census(values: DataFrame, declared: Sequence[str]) -> DataFrame:
    """Per top-level key: records having it, records where it is null, and declared."""
    entries = F.try_variant_get(F.col("value"), "$", "map<string,variant>")
    kv = values.select(F.explode(entries).alias("field_name", "v"))
    return kv.groupBy("field_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.is_variant_null("v"), True)).alias("nulls"),
    ).withColumn("declared", F.col("field_name").isin(list(declared)))


def stage_records(spark: SparkSession, responses: DataFrame, path: str) -> DataFrame:
    """Write the records once, with their event time in ms when it is a JSON number.

    Every later step of a run reads this copy, so a response is fetched and
    parsed only once however many actions follow.
    """
    vals = record_values(responses).select(
        "response_id",
        "position",
        "record",
        J.epoch_ms_number(J.field(F.col("value"), "timestamp")).alias("event_ms"),
    )
    vals.write.mode("overwrite").parquet(f"{path}/records")
    return spark.read.parquet(f"{path}/records")


def inferred_records(spark: SparkSession, staged_path: str) -> DataFrame:
    """Staged records with a column for every key, typed as the records imply, one row per record."""
    staged = spark.read.parquet(f"{staged_path}/records")
    found = implied_schema(staged, landed=True)
    stored = StructType([StructField(f.name, storable(f.dataType)) for f in found])
    columns = StructType([StructField(n, f.dataType) for n, f in zip(column_names(found.names), stored)])
    # The cast goes by position: keys that differ only in case become separate columns.
    parsed = F.from_json("record", stored).cast(columns)
    texts = {name: key for name, key, f in zip(columns.names, found.names, stored) if isinstance(f.dataType, StringType)}
    written = J.texts_as_written(F.col("record"), F.try_parse_json("record"), list(texts.values()))
    rows = staged.select("response_id", "position", "event_ms", parsed.alias("r"), written.alias("w"))

    def value(name: str) -> Column:
        read = F.col(f"r.`{name}`")
        return F.when(read.isNotNull(), F.coalesce(F.col("w")[texts[name]], read)).alias(name) if name in texts else read

    return rows.select("response_id", "position", "event_ms", *map(value, columns.names))


def type_names(spark: SparkSession, schema: StructType) -> DataFrame:
    """Schema fields as (field_name, inferred_type) in lower-case type syntax."""
    rows = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    return spark.createDataFrame(rows, "field_name string, inferred_type string")


def responses_of_pages(pages: DataFrame) -> DataFrame:
    """Fetched feed pages in the shape of recorded responses, for the same parsing."""
    from strata.sources.http import as_responses

    return as_responses(pages)
