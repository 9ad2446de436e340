"""CSV jobs against Python's csv module reading the same files."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from strata.jobs import csv as CJ
from strata.sources import csv_lines as C
from tests import brute
from tests.compare import assert_same_rows

INT = re.compile(r"-?[0-9]+")
DEC = re.compile(r"-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?")


def convert(text, kind):
    if text is None or text == "":
        return None
    if kind == "string":
        return text
    if kind in ("int", "bigint"):
        if not INT.fullmatch(text):
            return None
        v = int(text)
        lim = 2**31 if kind == "int" else 2**63
        return v if -lim <= v < lim else None
    if kind == "double":
        return float(text) if DEC.fullmatch(text) else None
    if kind == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    raise ValueError(kind)


def expected_records(data_dir):
    out = []
    for name, lines in brute.csv_files(data_dir).items():
        header = brute.split(lines[0][1])
        for no, line in lines[1:]:
            if line == "":
                continue
            fields = brute.split(line)
            row = [name.split(".")[0], name, no]
            for col, kind in brute.DECLARED.items():
                text = fields[header.index(col)] if col in header and header.index(col) < len(fields) else None
                row.append(convert(text, kind))
            out.append(tuple(row))
    return out


def test_split_fields_handles_quotes(spark):
    df = spark.createDataFrame(
        [('a,"b,c",,"say ""hi""",',), ("",), ('x,"",y',)], "line string"
    )
    got = [r.f for r in df.select(C.split_fields(df.line).alias("f")).collect()]
    assert got == [["a", "b,c", "", 'say "hi"', ""], [""], ["x", "", "y"]]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_csv_records(spark, request, which):
    d = request.getfixturevalue(which)
    got = Counter(tuple(r) for r in CJ.csv_records(spark, d).collect())
    assert got == Counter(expected_records(d))


def test_malformed_and_entities(spark, mid_dir):
    want_bad, want_names = set(), set()
    for name, lines in brute.csv_files(mid_dir).items():
        n = len(brute.split(lines[0][1]))
        recs = 0
        for no, line in lines[1:]:
            if line == "":
                continue
            recs += 1
            k = len(brute.split(line))
            if k != n:
                want_bad.add((name, no, k, n))
        want_names.add((name, name.split(".")[0], recs))
    assert {tuple(r) for r in CJ.csv_malformed_lines(spark, mid_dir).collect()} == want_bad
    assert {tuple(r) for r in CJ.csv_entity_names(spark, mid_dir).collect()} == want_names
    assert_same_rows(CJ.csv_entity_names(spark, mid_dir), mid_dir, CJ.CSV_ENTITY_NAMES_SQL)


def test_csv_scan_types(spark, mid_dir):
    values: dict[str, list] = {}
    for name, lines in brute.csv_files(mid_dir).items():
        header = brute.split(lines[0][1])
        for h in header:
            values.setdefault(h, [])
        for _, line in lines[1:]:
            if line == "":
                continue
            fields = brute.split(line)
            for i, h in enumerate(header):
                if i < len(fields) and fields[i] != "":
                    values[h].append(fields[i])

    def kind(vs):
        if not vs:
            return "string"
        if all(INT.fullmatch(v) and -(2**31) <= int(v) < 2**31 for v in vs):
            return "int"
        if all(INT.fullmatch(v) and -(2**63) <= int(v) < 2**63 for v in vs):
            return "bigint"
        if all(DEC.fullmatch(v) for v in vs):
            return "double"
        if all(v.lower() in ("true", "false") for v in vs):
            return "boolean"
        return "string"

    got = {r.column_name: r.inferred_type for r in CJ.csv_scan(spark, mid_dir).collect()}
    assert got == {h: kind(vs) for h, vs in values.items()}


def test_csv_to_bronze_tables_per_entity(spark, small_dir):
    df = CJ.csv_to_bronze(spark, small_dir)
    files = {f.split("/bronze/")[1].split("/")[0] for f in df.inputFiles()}
    assert files == {n.split(".")[0] + "_bronze" for n in brute.csv_files(small_dir)}
    assert Counter(tuple(r)[:15] for r in df.collect()) == Counter(expected_records(small_dir))


def test_csv_full_run(spark, small_dir):
    got = {r.table: r.rows for r in CJ.csv_full_run(spark, small_dir).collect()}
    recs = expected_records(small_dir)
    assert got["bronze/car_bronze"] == len(recs)
    assert got["silver/car_silver"] == sum(1 for r in recs if r[3] is not None)
    assert got["gold/car_vin_last_state_gold"] == len({r[3] for r in recs if r[3] is not None})


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_malformed_lines_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(CJ.csv_malformed_lines(spark, data_dir), data_dir, CJ.CSV_MALFORMED_LINES_SQL)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_csv_scan_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(CJ.csv_scan(spark, data_dir), data_dir, CJ.CSV_SCAN_SQL)


def test_replayed_delivery_lands_each_row_once(spark, tmp_path):
    from datetime import datetime, timezone

    from pyspark.sql import functions as F

    from strata import vehicles as V
    from strata.plans import layers

    # Made-up drop-file lines for the test: two deliveries of entity "cars".
    header = ",".join(V.MESSAGE_FIELDS)

    def line(vin, ms):
        return f"{vin},Maker,2020,M1,1.5,2.5,{ms},50,LOCKED,true,D,LOCKED"

    def records(name, rows):
        lines = [(name, 1, header)] + [(name, i + 2, line(v, ms)) for i, (v, ms) in enumerate(rows)]
        df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
        return C.typed_rows(df, V.MESSAGE_SCHEMA)

    rt = datetime(2024, 4, 1, tzinfo=timezone.utc)
    lake = str(tmp_path / "lake")
    first = records("cars.a.csv", [("V1", 1709510400000), ("V2", 1709514000000)])
    second = records("cars.b.csv", [("V3", 1709510400000), ("V4", 1709517600000), ("V5", None)])
    CJ.land_entities(spark, first, str(tmp_path / "e0"), rt, lake=lake, mode="append")
    # An earlier attempt at the second delivery committed one row before it stopped.
    partial = second.where(F.col("line_no") == 3).select(*CJ.CSV_COLUMNS)
    layers.land_bronze(partial, lake, "cars", V.EVENT_TIME, rt, mode="append")
    want = [("cars.a.csv", 2), ("cars.a.csv", 3), ("cars.b.csv", 2), ("cars.b.csv", 3), ("cars.b.csv", 4)]
    for attempt in ("e1", "e1-again"):
        CJ.land_entities(spark, second, str(tmp_path / attempt), rt, lake=lake, mode="append", replayed=True)
        table = spark.read.parquet(f"{lake}/bronze/cars_bronze")
        assert sorted((r.file_name, r.line_no) for r in table.collect()) == want


def test_many_entities_are_landed_and_read_as_one(spark, tmp_path):
    from datetime import datetime, timezone

    from strata import vehicles as V

    # Made-up drop files for the test: one entity each, some with names that folders can't hold as they are.
    names = [f"cars {i}%=#{i}.a.csv" for i in range(12)]
    lines = [(n, 1, "vin,timestamp") for n in names]
    lines += [(n, 2 + i, f"V{i},{ms}") for n in names for i, ms in enumerate(["1709510400000", "1709514000000", ""])]
    records = C.typed_rows(spark.createDataFrame(lines, "file_name string, line_no int, line string"), V.MESSAGE_SCHEMA)
    df = CJ.land_entities(spark, records, str(tmp_path / "run"), datetime(2024, 4, 1, tzinfo=timezone.utc))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
    got = sorted((r.entity, r.line_no, str(r.date), r.hour) for r in df.collect())
    hours = [(2, "2024-03-04", 0), (3, "2024-03-04", 1), (4, "None", None)]
    assert got == sorted((n.split(".")[0], *h) for n in names for h in hours)
    assert {p.name for p in (tmp_path / "run/lake/bronze").iterdir()} == {n.split(".")[0] + "_bronze" for n in names}
