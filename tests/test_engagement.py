"""Engagement analyses agree with their reference SQL on the table with nulls,
repeated rows and repeated keys and on the smallest scale; channel rules are
checked on hand-built source and medium pairs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickstar import jobs
from clickstar.operators import engagement
from clickstar.operators import engagement_sql as E
from tests.conftest import assert_same_rows, duck_over

NAMES = ["session_engagement", "scroll_depth", "exit_pages", "session_gap_histogram",
         "engaged_session_definition", "user_ltv_by_first_channel"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_on_odd_rows(spark, odd, name):
    assert_same_rows(getattr(jobs, f"run_{name}")(spark, odd), duck_over(odd, spark), getattr(E, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_at_small_scale(spark, sf0001, name):
    assert_same_rows(
        getattr(jobs, f"run_{name}")(spark, sf0001), duck_over(sf0001, spark), getattr(E, f"{name.upper()}_SQL")
    )


def test_channel_rules_on_built_pairs(spark):
    pairs = [
        (None, None, "Direct"),
        ("(direct)", "(none)", "Direct"),
        (" (Direct) ", "(not set)", "Direct"),
        ("(direct)", "organic", "Organic Search"),
        ("paid_search", "cpc", "Paid Search"),
        ("Google", "PPC", "Paid Search"),
        ("facebook", "paid_social", "Paid Social"),
        ("news_site", "banner", "Display"),
        ("partner", "retargeting", "Paid Other"),
        ("social_feed", "social", "Organic Social"),
        ("forum", "sm", "Organic Social"),
        (" organic_search", "organic", "Organic Search"),
        ("bing", None, "Organic Search"),
        ("mail_digest", "email", "Email"),
        ("E-Mail", "newsletter", "Email"),
        ("partner_site", "affiliate", "Affiliates"),
        ("partner_site", "referral", "Referral"),
        ("<Other>", "(data deleted)", "Unassigned"),
        (None, "referral", "Referral"),
        ("climbing-gear.example", "referral", "Referral"),
        ("research.example", None, "Unassigned"),
        ("google", "email", "Email"),
        ("m.facebook.com", None, "Organic Social"),
        ("", "", "Unassigned"),
    ]
    df = spark.createDataFrame(pairs, "source string, medium string, want string")
    got = df.select("want", engagement.channel_group(F.col("source"), F.col("medium")).alias("got")).collect()
    assert [(r["want"], r["got"]) for r in got] == [(r["want"], r["want"]) for r in got]


def test_gap_histogram_shares(spark, sf0001):
    rows = jobs.run_session_gap_histogram(spark, sf0001).orderBy("lower_seconds").collect()
    assert rows and rows[0]["share_at_least"] == pytest.approx(1.0)
    assert sum(r["share"] for r in rows) == pytest.approx(1.0)
    for a, b in zip(rows, rows[1:]):
        assert a["share_at_least"] == pytest.approx(a["share"] + b["share_at_least"])
