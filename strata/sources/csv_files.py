"""CSV files on storage: header-and-inference reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, infer: bool = True
) -> DataFrame:
    """Read a CSV file or folder with a header line.

    Without ``schema`` the column types are inferred from the values (a full
    pass over the data). Values keep their leading and trailing spaces, so the
    cleaning layer sees them as delivered.
    """
    reader = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    return reader.csv(path)


def entity_from_path(path: str) -> str:
    """Entity name of a file: its base name up to the first dot."""
    base = path.rstrip("/").rsplit("/", 1)[-1]
    return base.split(".", 1)[0]
