"""Feed payload handling on small messages built here, dirty cases included.

The flattening is checked against a plain-Python statement of the parse
rules, written with the json module.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from dockline import schemas
from dockline.functions import payloads

T0 = dt.datetime(2026, 3, 2, 8, 0, tzinfo=dt.timezone.utc)

GOOD_RECORD = {
    "stationcode": "00042", "name": "Place de l'Été", "is_installed": "OUI", "capacity": 30,
    "numdocksavailable": 18, "numbikesavailable": 12, "mechanical": 7, "ebike": 5,
    "is_renting": "OUI", "is_returning": "OUI", "duedate": "2024-01-01T08:00:00+00:00",
    "coordonnees_geo": {"lon": 2.35, "lat": 48.85},
    "nom_arrondissement_communes": "Commune 1", "code_insee_commune": None,
}

# Payloads made up for the test: good pages and every kind of dirt the feed shows.
PAYLOADS = [
    json.dumps({"total_count": 1200, "results": [GOOD_RECORD, GOOD_RECORD]}),
    json.dumps({"total_count": 7, "results": [None]}),
    json.dumps({"total_count": 7, "results": []}),
    json.dumps({"error_code": "TooManyRequests", "message": "quota exceeded"}),
    json.dumps("feed request failed"),
    "{}", "[]", '""', "null", "0", "false", " \n{ } ", "0.0", "-0",
    json.dumps({"total_count": 3, "results": [GOOD_RECORD]})[:-20],
    json.dumps({"total_count": "5", "results": [dict(GOOD_RECORD, capacity="5", numdocksavailable=1.5,
                                                     numbikesavailable=3000000000, stationcode=42)]}),
    json.dumps({"total_count": 9, "results": [dict(GOOD_RECORD, Capacity=3, capacity=None, extra_key=1)]}),
    json.dumps({"total_count": 9, "results": [dict(GOOD_RECORD, coordonnees_geo={"lon": 2.1})]}),
    json.dumps({"total_count": 9, "results": [dict(GOOD_RECORD, coordonnees_geo={"lon": 2.1, "lat": "n/a"})]}),
    json.dumps({"total_count": 9, "results": [dict(GOOD_RECORD, coordonnees_geo=None, duedate=None)]}),
    json.dumps({"total_count": 2, "results": [dict(GOOD_RECORD, name="Sœur Allée")]}, ensure_ascii=True),
]


def messages_frame(spark, texts, times=None):
    rows = [
        (None, t.encode("utf-8") if t is not None else None, "feed", 0, i, (times or {}).get(i, T0), 0)
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, schemas.MESSAGE)


def _int32(value):
    if isinstance(value, bool) or not isinstance(value, int):
        return None
    return value if -(2 ** 31) <= value < 2 ** 31 else None


def _text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return json.dumps(value)
    return json.dumps(value, separators=(",", ":"))


def expected_readings(texts):
    """The flattening rules, stated in plain Python."""
    out = []
    for text in texts:
        try:
            doc = json.loads(text)
        except (TypeError, ValueError):
            continue
        if not isinstance(doc, dict):
            continue
        results = doc.get("results")
        if not isinstance(results, list):
            continue
        total = _int32(doc.get("total_count"))
        for record in results:
            if record is None:
                out.append((total,) + (None,) * 15 + (T0,))
                continue
            geo = record.get("coordonnees_geo")
            if not isinstance(geo, dict) or any(
                v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))) for v in geo.values()
            ):
                geo = {}
            row = [total]
            for field in schemas.STATION_RECORD.fields:
                value = record.get(field.name)
                if field.name == "coordonnees_geo":
                    row += [None if geo.get("lon") is None else float(geo["lon"]),
                            None if geo.get("lat") is None else float(geo["lat"])]
                elif isinstance(field.dataType, type(schemas.READING["capacity"].dataType)):
                    row.append(_int32(value))
                else:
                    row.append(_text(value))
            row.append(T0)
            out.append(tuple(row))
    return out


def test_payload_text_replaces_invalid_bytes(spark):
    frame = spark.createDataFrame([(b"caf\xc3\xa9 \\u00e9",), (b"bad \xff end",), (None,)], "value binary")
    got = [r.t for r in frame.select(payloads.payload_text("value").alias("t")).collect()]
    assert got == ["café \\u00e9", "bad � end", None]


@pytest.mark.parametrize(
    "text,kept",
    [("{}", False), ("[]", False), ('""', False), ("null", False), ("0", False), ("false", False),
     (" { }\n", False), ("-0", False), ("0.0", False), ("0e3", False), ('"x"', True), ("[1]", True),
     ('{"total_count": 1, "results": []}', True), ("not json", True), ("1", True), ("true", True),
     ("00", True), ('{"a": {}}', True)],
)
def test_nonempty_payload(spark, text, kept):
    frame = messages_frame(spark, [text])
    assert frame.where(payloads.is_nonempty_payload("value")).count() == (1 if kept else 0)


def test_shallow_and_brackets(spark):
    texts = [
        '{"total_count": 1422, "results": [{"a": 1}, null]}',
        '{"total_count": "12", "results": []}',
        '{"results": null}',
        '"bare"',
    ]
    frame = messages_frame(spark, texts).select(
        payloads.parse_shallow(payloads.payload_text("value")).alias("e")
    ).select(
        F.col("e.total_count").alias("total_count"), F.col("e.results").alias("results"),
        payloads.strip_brackets(F.col("e.results")).alias("bikes"),
    )
    rows = [tuple(r) for r in frame.collect()]
    assert rows[0][0] == "1422" and json.loads(rows[0][1]) == [{"a": 1}, None]
    assert rows[0][2] == rows[0][1][1:-1]
    assert rows[1] == ("12", "[]", "")
    assert rows[2] == (None, None, None)
    assert rows[3] == (None, None, None)


def test_only_one_whole_object_parses(spark):
    # A made-up payload, cut off at every place and followed by other text.
    good = '{"total_count": 3, "results": [{"stationcode": "7", "capacity": "x"}]}'
    tails = (" x", "}", ",{}", "," + good, "]", "]junk[{}", ',{"end of text":0}]junk[{}')
    bad = [good[:n] for n in range(len(good))] + [good + tail for tail in tails] + ["[" + good + "]", good.replace('"', "'")]
    frame = spark.createDataFrame([(t,) for t in [good, f" {good}\n", *bad]], "text string")
    deep = frame.select(payloads.parse_snapshot(F.col("text")).alias("s")).select("s.total_count", F.size("s.results").alias("n")).collect()
    assert [tuple(r) for r in deep[:2]] == [(3, 1), (3, 1)]
    assert all(r.total_count is None and (r.n is None or r.n < 0) for r in deep[2:])
    shallow = frame.select(payloads.parse_shallow(F.col("text")).alias("s")).select("s.total_count", "s.results").collect()
    assert shallow[0].total_count == "3" and all(r.total_count is None and r.results is None for r in shallow[2:])


def test_shallow_parse_keeps_the_digits_of_a_fraction(spark):
    texts = ['{"total_count": 12.50, "results": [{"total_count": 7.0}]}', '{"results": [{"total_count": 7.0}], "total_count": 1e3}',
             '{"total_count": "12.50"}', '{"total_count": 12}', '{"total_count": [1.50]}']
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r.c for r in frame.select(payloads.parse_shallow(F.col("text"))["total_count"].alias("c")).collect()]
    assert got == ["12.50", "1e3", "12.50", "12", "[1.5]"]
