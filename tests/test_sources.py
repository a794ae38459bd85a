"""Reading shards, rendering parameters as text and JSON, and parsing the
intraday feed."""

from __future__ import annotations

import json
import os
import random
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Row
from pyspark.sql import functions as F

from clickstar import jobs
from clickstar.functions import double_text, json_string, params_json
from clickstar.schema import RAW_EVENT_SCHEMA
from clickstar.sources import read_events
from clickstar.sources.event_lines import parse_event_lines, rejection_reason
from tests.conftest import duck_over


def test_double_text_is_plain_and_shortest(spark):
    values = [1.0, 12.5, 1e7, 1.5e-4, -2.5e20, 123456789.123, 0.1 + 0.2, 49.99, -0.5, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(double_text(F.col("x"))).collect()]
    assert got == [
        "1", "12.5", "10000000", "0.00015", "-250000000000000000000", "123456789.123",
        "0.30000000000000004", "49.99", "-0.5", None,
    ]


def test_double_text_is_never_longer_than_needed(spark):
    rng = random.Random(5)
    values = [2e23, -2e23, 1e23, 9007199254740993.0, 0.012345678901234567, 1.7976931348623157e308]
    values += [rng.choice([-1, 1]) * rng.randrange(1, 10 ** rng.randrange(1, 17)) * 10.0 ** rng.randrange(-25, 25) for _ in range(20_000)]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", double_text(F.col("x"))).collect()
    assert [r for r in rows if r[1] != f"{Decimal(repr(r[0])):f}".removesuffix(".0")] == []


def test_json_string_escapes_quotes_backslashes_and_controls(spark):
    # Made-up strings exercising every escaping rule.
    texts = ['plain', 'say "hi"', 'back\\slash', 'tab\tnew\nline\x01', 'ünïcode ✓', None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(json_string(F.col("s"))).collect()]
    assert got == [
        '"plain"', '"say \\"hi\\""', '"back\\\\slash"', '"tab\\u0009new\\u000aline\\u0001"', '"ünïcode ✓"', "null",
    ]
    for t, g in zip(texts, got):
        assert json.loads(g) == t


def test_params_json_round_trips_every_row(spark, odd):
    raw = read_events(spark, os.path.join(odd, "web_events.parquet"))
    rows = raw.select("event_params", params_json("event_params").alias("j")).collect()
    for r in rows:
        if r["event_params"] is None:
            assert r["j"] is None
            continue
        parsed = json.loads(r["j"])
        assert len(parsed) == len(r["event_params"])
        for entry, p in zip(parsed, r["event_params"]):
            assert entry["key"] == p["key"]
            if p["value"] is None:
                assert entry["value"] is None
                continue
            for slot in ("string_value", "int_value", "float_value", "double_value"):
                assert entry["value"][slot] == p["value"][slot]


def test_read_event_shards_keeps_every_row(spark, odd):
    con = duck_over(odd)
    n = con.execute("SELECT COUNT(*) FROM web_events").fetchone()[0]
    df = jobs.run_read_event_shards(spark, odd)
    assert df.count() == n
    assert len(df.columns) == 46


def test_date_range_reaches_the_scan(spark, sf0001):
    path = os.path.join(sf0001, "web_events.parquet")
    df = read_events(spark, path, start_date="20240310", end_date="20240312")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "20240310" in plan
    con = duck_over(sf0001)
    want = con.execute(
        "SELECT COUNT(*) FROM web_events WHERE event_date BETWEEN '20240310' AND '20240312'"
    ).fetchone()[0]
    assert df.count() == want


def test_feed_lines_split_into_good_and_quarantined(spark, odd):
    lines = spark.read.parquet(os.path.join(odd, "event_lines.parquet"))
    good, bad = parse_event_lines(lines)
    assert good.count() + bad.count() == lines.count()
    assert bad.where(F.col("reason").isNull()).count() == 0
    assert bad.count() >= 2
    assert good.where(
        F.col("event_timestamp").isNull() | F.col("event_name").isNull() | ~F.col("event_date").rlike("^[0-9]{8}$")
    ).count() == 0


def test_feed_validity_rules(spark):
    # Made-up feed lines, one per rule.
    payloads = {
        "ok": '{"event_date":"20240503","event_timestamp":1714722109748872,"event_name":"page_view","extra":1}',
        "cut": '{"event_date":"20240503","event_timestamp":17147',
        "null": "null",
        "empty": "",
        "text_ts": '{"event_date":"20240503","event_timestamp":"abc","event_name":"page_view"}',
        "dashed_date": '{"event_date":"2024-05-03","event_timestamp":1,"event_name":"page_view"}',
        "no_name": '{"event_date":"20240503","event_timestamp":1}',
        "bad_day": '{"event_date":"20240230","event_timestamp":1,"event_name":"x"}',
    }
    lines = spark.createDataFrame(
        [Row(received_at=None, shard="feed", payload=p) for p in payloads.values()],
        "received_at timestamp, shard string, payload string",
    )
    good, bad = parse_event_lines(lines)
    assert [r["event_name"] for r in good.collect()] == ["page_view"]
    assert good.columns == ["received_at"] + RAW_EVENT_SCHEMA.fieldNames()
    assert bad.count() == len(payloads) - 1


def test_deduplicated_events_are_the_distinct_union(spark, odd):
    con = duck_over(odd)
    want = con.execute(
        "SELECT COUNT(*) FROM (SELECT DISTINCT * FROM (SELECT * FROM web_events UNION ALL SELECT * FROM late_events))"
    ).fetchone()[0]
    assert jobs.run_deduplicate_events(spark, odd).count() == want


def test_pattern_selects_shard_files_and_folders(spark, sf0001, tmp_path):
    events = read_events(spark, f"{sf0001}/web_events.parquet").limit(10)
    for name in ("events_20240305", "events_20240306", "other_20240305"):
        events.write.parquet(str(tmp_path / name))
    part = next((tmp_path / "events_20240305").glob("part-*.parquet"))
    (tmp_path / "events_20240307.parquet").write_bytes(part.read_bytes())
    assert read_events(spark, str(tmp_path), pattern="events_*").count() == 20 + spark.read.parquet(str(part)).count()
    with pytest.raises(AnalysisException):
        read_events(spark, str(tmp_path), pattern="missing_*").count()


def test_a_line_is_one_json_object(spark):
    # Made-up feed lines: one good object with something around it.
    good = '{"event_timestamp": 1, "event_name": "a", "event_date": "20240503"}'
    lines = [good, "\n\t" + good, good + " ", good + " x", good + good, good + "," + good, good + "}", good.replace('"', "'")]
    df = spark.createDataFrame([(x,) for x in lines], "payload string")
    got = [r[0] for r in df.select(rejection_reason(F.col("payload")).isNull()).collect()]
    assert got == [True] * 3 + [False] * 5
