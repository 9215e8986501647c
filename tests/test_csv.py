"""Chart CSV parsing, export and folder ingest.

The parse is checked against a plain-Python reading of the rules (the csv
module plus explicit type rules), on lines built here and on the tables.
"""

from __future__ import annotations

import csv as pycsv
import datetime as dt
import math
import os
import re
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockline import schemas
from dockline.plans import charts
from dockline.sources import csv
from dockline.sources import tables

from row_bags import bag

_INT = re.compile(r"^[+-]?[0-9]+$")
_FLOAT = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
_DATE = re.compile(r"^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?$")


def _typed(text, data_type):
    if text is None or text == "":
        return None
    if isinstance(data_type, T.IntegerType):
        if _INT.match(text) and -(2 ** 31) <= int(text) < 2 ** 31:
            return int(text)
        return None
    if isinstance(data_type, T.FloatType):
        if text == "NaN":
            return float("nan")
        return float(text) if _FLOAT.match(text) else None
    if isinstance(data_type, T.BooleanType):
        return {"true": True, "false": False}.get(text.lower())
    if isinstance(data_type, T.DateType):
        m = _DATE.match(text)
        if not m:
            return None
        try:
            return dt.date(int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1))
        except ValueError:
            return None
    return text


def python_scan(rows, schema=schemas.CHART_ENTRY):
    """(file_name, line_number, line) rows parsed the way the chart scan promises."""
    out = []
    for file_name, line_number, line in rows:
        if not file_name.endswith(".csv"):
            continue
        if line.endswith("\r"):
            line = line[:-1]
        if line == "":
            continue
        fields = next(pycsv.reader([line], delimiter=",", quotechar='"', doublequote=True))
        fields = (fields + [None] * len(schema.fields))[: len(schema.fields)]
        out.append(tuple(_typed(v, f.dataType) for v, f in zip(fields, schema.fields)))
    return out


def _float32(value):
    if isinstance(value, float) and not math.isnan(value):
        return float(f"{value:.6g}")
    return value


def comparable(rows):
    return bag([tuple(_float32(v) for v in row) for row in rows])


# Lines made up for the test, one per dirty case of chart files.
HEADER = "," + ",".join(schemas.CHART_COLUMNS[1:])
GOOD = ("3,Mañana Summer,18,\"Mikasha Draan, Elly\",https://tracks.example/t/1,Indonesia,top200,SAME,9677,t1,"
        "Pane night,6,357812,False,1983-02-25,\"['AG', 'AI']\",0.5,0.75,5,-4.0,1,0.1,0.2,0.0,0.3,0.4,120.5,4")
CASES = [
    ("a.csv", 1, HEADER),
    ("a.csv", 2, GOOD),
    ("a.csv", 3, GOOD + "\r"),
    ("a.csv", 4, ""),
    ("a.csv", 5, GOOD.replace(",18,", ",12.0,").replace(",9677,", ",3000000000,")),
    ("a.csv", 6, GOOD.replace("1983-02-25", "2017")),
    ("a.csv", 7, GOOD.replace("1983-02-25", "2017-03")),
    ("a.csv", 8, GOOD.replace("False", "TRUE").replace(",0.5,", ",NaN,")),
    ("a.csv", 9, "7,Only a few,fields"),
    ("a.csv", 10, GOOD + ",extra,fields"),
    ("a.csv", 11, GOOD.replace("Mañana Summer", '"Paper - ""Extended"" Mix"')),
    ("a.csv", 12, GOOD.replace("Mañana Summer", " padded title  ")),
    ("b.CSV", 1, GOOD),
    ("b.csv.bak", 1, GOOD),
    ("notes.txt", 1, GOOD),
]


def lines_frame(spark, rows=CASES):
    return spark.createDataFrame(rows, "file_name string, line_number int, line string")


def test_parse_lines_matches_python(spark):
    got = csv.parse_csv_lines(csv.csv_lines(lines_frame(spark)), schemas.CHART_ENTRY)
    assert got.columns == schemas.CHART_COLUMNS
    assert comparable(got.collect()) == comparable(python_scan(CASES))


def test_dirty_cases(spark):
    rows = csv.parse_csv_lines(csv.csv_lines(lines_frame(spark)), schemas.CHART_ENTRY,
                               keep=("line_number",)).collect()
    by_line = {r.line_number: r for r in rows}
    assert len(rows) == 11
    assert by_line[1]["_c0"] is None and by_line[1].title == "title" and by_line[1]["rank"] is None
    assert by_line[3].af_time_signature == 4
    assert by_line[5]["rank"] is None and by_line[5].streams is None and by_line[5].popularity == 6
    assert by_line[6].release_date == dt.date(2017, 1, 1)
    assert by_line[7].release_date == dt.date(2017, 3, 1)
    assert by_line[8].explicit is True and math.isnan(by_line[8].af_danceability)
    assert by_line[9].title == "Only a few" and by_line[9].af_tempo is None
    assert by_line[10].af_time_signature == 4
    assert by_line[11].title == 'Paper - "Extended" Mix'
    assert by_line[12].title == " padded title  "


def test_chart_scan_matches_python_on_tables(spark, odd_tables):
    raw = tables.read_table(spark, odd_tables, "chart_files").collect()
    got = charts.chart_csv_scan(spark, odd_tables)
    assert comparable(got.collect()) == comparable(python_scan([tuple(r) for r in raw]))


def test_sql_on_file_is_text(spark, odd_tables):
    raw = tables.read_table(spark, odd_tables, "chart_files").collect()
    got = charts.chart_sql_on_file(spark, odd_tables)
    assert got.columns == [f"_c{i}" for i in range(28)]
    assert all(isinstance(f.dataType, T.StringType) for f in got.schema.fields)
    assert bag(got.collect()) == bag(python_scan([tuple(r) for r in raw], schemas.CHART_TEXT))


def test_file_reader_equals_line_parser(spark, scratch_dir):
    for name in {c[0] for c in CASES}:
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8", newline="") as handle:
            for file_name, _, line in sorted(c for c in CASES if c[0] == name):
                handle.write(line + "\n")
    from_files = csv.read_csv_files(spark, scratch_dir, schemas.CHART_ENTRY)
    from_lines = csv.parse_csv_lines(csv.csv_lines(lines_frame(spark)), schemas.CHART_ENTRY)
    assert comparable(from_files.collect()) == comparable(from_lines.collect())


def test_sample_is_first_rows_by_file_and_line(spark, odd_tables):
    raw = sorted(tuple(r) for r in tables.read_table(spark, odd_tables, "chart_files").collect())
    expected = python_scan(raw)[:100]
    got = charts.chart_sample_rows(spark, odd_tables, n=100)
    # Empty text written to CSV reads back as null.
    assert comparable(got.collect()) == comparable(
        [tuple(None if v == "" else v for v in row) for row in expected]
    )


def test_feature_export_round_trip(spark, odd_tables, scratch_dir):
    got = charts.chart_feature_export(spark, odd_tables, work_dir=scratch_dir)
    assert got.columns == charts.FEATURE_SCHEMA.names
    exported = [f for f in os.listdir(os.path.join(scratch_dir, "exports", "chart_features")) if f.startswith("part-")]
    assert len(exported) == 1 and exported[0].endswith(".csv")
    with open(os.path.join(scratch_dir, "exports", "chart_features", exported[0]), encoding="utf-8") as handle:
        assert handle.readline().rstrip("\n") == ",".join(charts.FEATURE_SCHEMA.names)
    scanned = [tuple(r) for r in charts.chart_csv_scan(spark, odd_tables).collect()]
    assert got.count() == len(scanned)
    assert got.where(F.col("af_energy").isNull() | F.isnan("af_energy") | F.col("Weight").isNull()).count() == 0


def test_headed_csv_round_trip(spark, scratch_dir):
    frame = csv.parse_csv_lines(csv.csv_lines(lines_frame(spark)), schemas.CHART_ENTRY)
    csv.write_headed_csv(frame, scratch_dir + "/out", single_file=True)
    back = csv.read_headed_csv(spark, scratch_dir + "/out", schemas.CHART_ENTRY)
    assert comparable(back.collect()) == comparable(
        [tuple(None if v == "" else v for v in r) for r in frame.collect()]
    )


@pytest.mark.parametrize("files_per_batch", [1, 4])
def test_folder_ingest_by_groups(spark, scratch_dir, files_per_batch):
    source = os.path.join(scratch_dir, "in")
    os.makedirs(source)
    for name in {c[0] for c in CASES}:
        with open(os.path.join(source, name), "w", encoding="utf-8", newline="") as handle:
            for file_name, _, line in sorted(c for c in CASES if c[0] == name):
                handle.write(line + "\n")
    with open(os.path.join(source, "c.csv"), "w", encoding="utf-8") as handle:
        handle.write(GOOD + "\n")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    got = charts.ingest_chart_folder(spark, source, out, ck, files_per_batch)
    assert got.columns[0] == "file_name"
    assert sorted(d for d in os.listdir(out) if d.startswith("file_name=")) == ["file_name=a.csv", "file_name=c.csv"]
    assert [[f for f in os.listdir(f"{out}/file_name={name}") if not f.startswith(".")] for name in ("a.csv", "c.csv")] == [["a.csv"], ["c.csv"]]
    expected = [("a.csv",) + r for r in python_scan(sorted(c for c in CASES if c[0] == "a.csv"))]
    expected += [("c.csv",) + r for r in python_scan([("c.csv", 1, GOOD)])]
    assert comparable(got.collect()) == comparable([tuple(None if v == "" else v for v in r) for r in expected])
    # A restart with the same checkpoint finds nothing new and changes nothing.
    again = charts.ingest_chart_folder(spark, source, out, ck, files_per_batch)
    assert again.count() == got.count()


def _write_case_files(folder):
    os.makedirs(folder, exist_ok=True)
    for name in {c[0] for c in CASES}:
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as handle:
            for file_name, _, line in sorted(c for c in CASES if c[0] == name):
                handle.write(line + "\n")


def test_sql_directly_over_files(spark, scratch_dir):
    _write_case_files(scratch_dir)
    got = csv.sql_over_files(spark, scratch_dir, "chart_text_files", schemas.CHART_TEXT)
    assert got.columns == [f"_c{i}" for i in range(28)]
    assert bag(got.collect()) == bag(python_scan(CASES, schemas.CHART_TEXT))


def test_ddl_with_nested_types(spark):
    rows = spark.createDataFrame([(1, "a", 2, ["x"], {"lon": 2.5}, "2026-03-02 00:00:00", "1.25")],
                                 "a int, b string, c int, d array<string>, e map<string, double>, f string, g string")
    typed = tables.apply_ddl_schema(rows, "Id INT, First STRING, Hits INT, Campaigns ARRAY<STRING>, geo MAP<STRING, DOUBLE>, "
                                          "at TIMESTAMP, price DECIMAL(10, 2)")
    assert typed.columns == ["Id", "First", "Hits", "Campaigns", "geo", "at", "price"]
    assert typed.schema["Campaigns"].dataType == T.ArrayType(T.StringType())
    assert typed.schema["geo"].dataType == T.MapType(T.StringType(), T.DoubleType())
    row = typed.first()
    assert row.geo == {"lon": 2.5} and row["at"].year == 2026 and row.price == Decimal("1.25")


def _python_features(row):
    """Index, lower title, class and weight, then zeros for missing numbers, in plain Python."""
    values = dict(zip(schemas.CHART_COLUMNS, row))
    energy, loudness = values["af_energy"], values["af_loudness"]

    def above(v):
        return v is not None and (math.isnan(v) or v > 0.5)

    klass = "High Energy" if above(energy) else "Loud" if above(loudness) else "Classical"
    weight = None if energy is None or loudness is None else float(np.float32(loudness) + np.float32(energy))
    out = []
    for field in schemas.CHART_ENTRY.fields:
        v = values[field.name]
        if field.name == "title" and v is not None:
            v = v.lower()
        if isinstance(field.dataType, (T.IntegerType, T.FloatType)) and (v is None or (isinstance(v, float) and math.isnan(v))):
            v = 0
        out.append(v)
    out.append(klass)
    out.append(0.0 if weight is None or math.isnan(weight) else weight)
    return tuple(None if v == "" else v for v in out)


def test_feature_export_matches_python(spark, odd_tables, scratch_dir):
    raw = [tuple(r) for r in tables.read_table(spark, odd_tables, "chart_files").collect()]
    got = charts.chart_feature_export(spark, odd_tables, work_dir=scratch_dir)
    assert comparable(got.collect()) == comparable([_python_features(r) for r in python_scan(raw)])
