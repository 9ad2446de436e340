"""CSV files on storage: header-and-inference reads and landing by file name."""

from __future__ import annotations

from strata.plans.ingest import csv_file_to_bronze
from strata.sources.csv_files import entity_from_path, read_csv


def test_read_and_land_csv_file(spark, tmp_path):
    # Made-up rows: a padded name, an empty field and a quoted comma.
    path = tmp_path / "vehicles_drop.2024.csv"
    path.write_text('id,name,timestamp\n1, Ford ,1704067200000\n2,,-1\n3,"a,b",\n')
    df = read_csv(spark, str(path))
    assert dict(df.dtypes) == {"id": "int", "name": "string", "timestamp": "bigint"}
    assert sorted(r.name or "" for r in df.collect()) == ["", " Ford ", "a,b"]
    stored = csv_file_to_bronze(spark, str(path), str(tmp_path / "lake"), time_col="timestamp")
    assert stored.path.endswith("/bronze/vehicles_drop_bronze")
    got = {r.id: (r.date and r.date.isoformat(), r.hour) for r in stored.table.collect()}
    assert got == {1: ("2024-01-01", 0), 2: ("1969-12-31", 23), 3: (None, None)}
    assert entity_from_path("/x/y/name") == "name"
    no_time = csv_file_to_bronze(spark, str(path), str(tmp_path / "lake2"))
    assert no_time.table.select("date", "hour").distinct().count() == 1


def test_long_quoted_values(spark):
    """Values of any length, with commas and doubled quotes inside quotes."""
    from pyspark.sql import functions as F

    from strata.sources.csv_lines import split_fields

    long = "a,b" * 60_000 + 'say "hi"' * 1_000
    line = 'x,"' + long.replace('"', '""') + '",,"end"'
    df = spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line")).alias("f"))
    assert df.first().f == ["x", long, "", "end"]
