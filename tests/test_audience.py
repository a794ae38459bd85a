"""Identity stitching, approximate aggregates, search-term folding and the
purchase score, checked against brute force or their stated bounds."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickstar import jobs
from clickstar.operators import audience, reports, staging
from clickstar.sources import read_events


def _raw(spark, folder):
    return read_events(spark, os.path.join(folder, "web_events.parquet"))


def test_identity_stitching_matches_union_find(spark, odd):
    raw = _raw(spark, odd)
    rows = raw.select("user_pseudo_id", "user_id").where(F.col("user_pseudo_id").isNotNull()).distinct().collect()
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        find(("c", r["user_pseudo_id"]))
        if r["user_id"] is not None:
            a, b = find(("c", r["user_pseudo_id"])), find(("l", r["user_id"]))
            if a != b:
                parent[a] = b
    comps: dict = {}
    for node in list(parent):
        comps.setdefault(find(node), []).append(node)
    want = {}
    for members in comps.values():
        clients = sorted(n[1] for n in members if n[0] == "c")
        logins = sum(1 for n in members if n[0] == "l")
        for c in clients:
            want[c] = (min(clients, key=lambda s: s.encode("utf-8")), len(clients), logins)
    got = {r["user_pseudo_id"]: (r["person_key"], r["clients"], r["logins"])
           for r in audience.identity_stitching(raw).collect()}
    assert got == want


def test_chains_of_any_length_join_one_person(spark):
    # Made-up clients and logins forming one long chain c0-l0-c1-l1-...
    rows = []
    for i in range(12):
        rows.append((f"c{i:02d}", f"l{i:02d}"))
        rows.append((f"c{i + 1:02d}", f"l{i:02d}"))
    df = spark.createDataFrame(rows, "user_pseudo_id string, user_id string")
    out = audience.identity_stitching(df).collect()
    assert {r["person_key"] for r in out} == {"c00"}
    assert {(r["clients"], r["logins"]) for r in out} == {(13, 12)}


def test_approx_total_users_within_bounds(spark, sf001):
    exact = jobs.run_total_users(spark, sf001)
    approx = jobs.run_approx_total_users(spark, sf001)
    keys = ["event_date", "device_category", "geo_country", "geo_region", "geo_city", "traffic_source"]
    cond = [exact[k].eqNullSafe(approx[k]) for k in keys]
    joined = exact.join(approx, cond, "full_outer").select("total_user_ct", "approx_user_ct").toPandas()
    assert joined.isna().sum().sum() == 0
    err = (joined.approx_user_ct - joined.total_user_ct).abs()
    tight = err <= joined.total_user_ct.mul(0.05).clip(lower=1)
    loose = err <= joined.total_user_ct.mul(0.15).clip(lower=2)
    assert tight.mean() >= 0.99 and loose.all()


def test_duration_quantiles_hit_their_ranks(spark, sf001):
    sessions = jobs.run_session_metrics(spark, sf001).toPandas()
    q = jobs.run_approx_duration_quantiles(spark, sf001).toPandas()
    for _, row in q.iterrows():
        group = sessions[
            (sessions.date == row.date)
            & ((sessions.device_category == row.device_category)
               | (sessions.device_category.isna() & pd.isna(row.device_category)))
        ].session_duration_seconds
        assert len(group) == row.sessions
        for qq, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[col]
            assert v in set(group)
            assert (group <= v).mean() >= qq - 0.01
            assert (group < v).mean() <= qq + 0.01


def test_heavy_hitter_pages_within_bounds(spark, sf001):
    raw = _raw(spark, sf001)
    views = raw.where(F.col("event_name") == "page_view").select(reports.page_of_view().alias("p")).where(
        F.col("p").isNotNull()
    )
    exact = {r["p"]: r["count"] for r in views.groupBy("p").count().collect()}
    n = sum(exact.values())
    got = {r["page_location"]: r["est_views"] for r in jobs.run_approx_top_pages(spark, sf001).collect()}
    for page, v in exact.items():
        if v >= 0.01 * n:
            assert page in got
    for page, est in got.items():
        assert exact[page] >= 0.005 * n
        assert abs(est - exact[page]) <= 0.005 * n


def test_search_terms_fold_case_spacing_and_unicode(spark):
    # Made-up search events differing only in case, spacing and composition.
    terms = ["Café  Latte", "café latte", " CAFÉ LATTE ", "ｃａｆé latte", "   "]
    params = [[{"key": "search_term", "value": {"string_value": t, "int_value": None, "float_value": None,
                                                "double_value": None}}] for t in terms]
    rows = [("view_search_results", p, f"u{i}", i) for i, p in enumerate(params)]
    df = spark.createDataFrame(
        rows,
        "event_name string, event_params array<struct<key:string,value:struct<string_value:string,"
        "int_value:bigint,float_value:double,double_value:double>>>, user_pseudo_id string, ga_session_id bigint",
    )
    out = reports.search_terms(df).collect()
    assert [(r["term"], r["searches"], r["clients"]) for r in out] == [("café latte", 4, 4)]


def test_purchase_score_ranks_buyers_higher(spark, sf001):
    raw = _raw(spark, sf001)
    scores = jobs.run_purchase_propensity(spark, sf001).toPandas()
    cut, end = 1713225600000000, 1714521600000000
    buyers = {r[0] for r in raw.where(
        (F.col("event_name") == "purchase") & (F.col("event_timestamp") >= cut) & (F.col("event_timestamp") < end)
    ).select("user_pseudo_id").distinct().collect()}
    scores["label"] = scores.user_pseudo_id.isin(buyers).astype(int)
    assert scores.score.between(0, 1).all()
    pos, neg = scores[scores.label == 1].score, scores[scores.label == 0].score
    if len(pos) >= 20:
        ranks = scores.score.rank()
        auc = (ranks[scores.label == 1].sum() - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))
        assert auc >= 0.58
    again = jobs.run_purchase_propensity(spark, sf001).toPandas()
    assert scores.sort_values("user_pseudo_id").score.round(9).tolist() == \
        again.sort_values("user_pseudo_id").score.round(9).tolist()


def test_long_chain_settles_in_logarithmic_rounds(spark):
    # Made-up chain of 65 clients through 64 logins, smallest client at one end:
    # two hops a round alone would need 32 rounds; pointer jumping needs far fewer.
    rows = []
    for i in range(64):
        rows.append((f"c{i:03d}", f"l{i:03d}"))
        rows.append((f"c{i + 1:03d}", f"l{i:03d}"))
    df = spark.createDataFrame(rows, "user_pseudo_id string, user_id string")
    out = audience.identity_stitching(df, max_rounds=8).collect()
    assert {r["person_key"] for r in out} == {"c000"}
    assert {(r["clients"], r["logins"]) for r in out} == {(65, 64)}
    with pytest.raises(RuntimeError, match="not settled"):
        audience.identity_stitching(df, max_rounds=2)
