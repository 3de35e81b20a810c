"""Edge cases of the operators on small hand-built rows, including odd ones."""

import datetime as dt
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from custlake.operators import churn, graph, lookups, profile
from custlake.sources.schemas import SCHEMAS

D = dt.date
UTC = dt.timezone.utc


def T(*a):
    return dt.datetime(*a, tzinfo=UTC)


def features(spark, rows):
    schema = (
        "account_id string, customer_id string, tenure_months bigint, autopay int, credit_risk int, product_count bigint, "
        "total_mrc double, unpaid_ct bigint, avg_uptime double, avg_latency double, avg_csat double, cancel_ct bigint, "
        "churn_label bigint, status string, credit_class string"
    )
    return spark.createDataFrame(rows, schema)


def test_rule_score_band_edges_are_exact(spark):
    rows = [
        # 10 + 10 (short tenure) + 5 (no autopay) = 0.25, Low
        ("A1", "C1", 3, 0, 0, 1, 10.0, 0, 100.0, 20.0, 5.0, 0, 0, "active", "A"),
        # 10 + 25 (suspended) + 20 (degraded) = 0.55 exactly is High
        ("A2", "C2", 12, 1, 0, 1, 10.0, 0, 98.0, 20.0, 5.0, 0, 0, "suspended", "A"),
        # long tenure and autopay: 10 - 5 = 0.05
        ("A3", "C3", 60, 1, 0, 1, 10.0, 0, 100.0, 20.0, 5.0, 0, 0, "active", "A"),
        # everything: clipped to 0.98
        ("A4", "C4", 2, 0, 2, 0, 0.0, 9, 90.0, 90.0, 1.0, 3, 1, "suspended", None),
    ]
    got = {r.account_id: r for r in churn.rule_churn_score(features(spark, rows)).collect()}
    assert got["A1"].churn_probability == 0.25 and got["A1"].risk_band == "Low"
    assert got["A2"].churn_probability == 0.55 and got["A2"].risk_band == "High"
    assert got["A2"].top_reason == "account suspended"
    assert got["A3"].churn_probability == 0.05 and got["A3"].top_reason == "stable account"
    assert got["A4"].churn_probability == 0.98
    # 10 + 20 (degraded) = 0.30 exactly, which is Medium
    edge = features(spark, [("A5", "C5", 12, 1, 0, 1, 1.0, 0, 98.5, 20.0, 5.0, 0, 0, "active", "A")])
    r = churn.rule_churn_score(edge).first()
    assert r.churn_probability == 0.3 and r.risk_band == "Medium" and r.top_reason == "degraded service"


def test_propensity_is_the_logistic_of_the_fixed_coefficients(spark):
    rows = [("A1", "C1", 3, 0, 2, 1, 1.0, 5, 98.0, 20.0, 2.0, 1, 1, "active", "C")]
    r = churn.churn_propensity(features(spark, rows)).first()
    z = -1.9 + 0.55 * 3 + 1.1 + 1.0 + 1.6 + 0.8 + 0.4 + 0.7
    assert math.isclose(r.z, z) and math.isclose(r.propensity, 1 / (1 + math.exp(-z)))


def test_recent_outage_cutoff_is_midnight_utc(spark):
    out = spark.createDataFrame(
        [("O1", "G1", T(2026, 6, 16, 0, 0)), ("O2", "G2", T(2026, 6, 15, 23, 59)), ("O3", "G1", T(2026, 7, 3))],
        "outage_id string, geo_id string, start_time timestamp",
    )
    got = {r.geo_id: r.recent_outages for r in profile.recent_outage_geos(out, "2026-06-30", 14).collect()}
    assert got == {"G1": 2}


def test_stratified_split_is_exact_and_partition_independent(spark):
    rows = [(f"ACC{i:05d}", 1 if i % 7 == 0 else 0) for i in range(2000)]
    df = spark.createDataFrame(rows, "account_id string, churn_label bigint")
    a = churn.stratified_split(df.repartition(3)).collect()
    b = churn.stratified_split(df.repartition(11)).collect()
    assert sorted(a) == sorted(b)
    for label in (0, 1):
        n = sum(1 for _, y in rows if y == label)
        test = sum(1 for r in a if r.churn_label == label and r.split == "test")
        assert test == math.floor(0.25 * n + 0.5)
    assert len({r.account_id for r in a}) == len(rows)


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    total = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return total / (len(pos) * len(neg))


def test_auc_counts_ties_half(spark):
    pairs = [(0.1, 0), (0.4, 1), (0.4, 0), (0.35, 1), (0.8, 1), (0.2, 0), (0.4, 1), (0.05, 1)]
    df = spark.createDataFrame(pairs, "score double, churn_label bigint")
    r = churn.auc_summary(spark, df, "churn_label", "score").first()
    assert (r.positives, r.negatives) == (5, 3)
    assert math.isclose(r.auc, brute_auc(pairs)) and math.isclose(r.base_rate, 5 / 8)
    one_class = spark.createDataFrame([(0.3, 1)], "score double, churn_label bigint")
    assert churn.auc_summary(spark, one_class, "churn_label", "score").first().auc is None


def test_top_reason_uses_standardized_signed_weights(spark):
    rows = [
        ("A1", "C1", 1, 0, 2, 1, 1.0, 3, 90.0, 80.0, 1.0, 1, 1, "active", "C"),
        ("A2", "C2", 60, 1, 0, 3, 1.0, 0, 100.0, 20.0, 5.0, 0, 0, "active", "A"),
        ("A3", "C3", 30, 1, 1, 2, 1.0, 0, 99.9, 21.0, 4.0, 0, 0, "active", "B"),
    ]
    f = features(spark, rows)
    bands = spark.createDataFrame([("A1", "High"), ("A2", "Low"), ("A3", "Medium")], "account_id string, risk_band string")
    got = {r.account_id: r.top_reason for r in churn.top_reason(f, bands, {"credit_risk": 10.0}).collect()}
    assert got["A2"] == "stable account" and got["A1"] == "credit risk"


def test_cross_sell_picks_first_gap_and_skips_owners_of_all(spark):
    acc = spark.createDataFrame(
        [("A1", "C1", "active"), ("A2", "C2", "active"), ("A3", "C3", "cancelled"), ("A4", "C4", "active"), ("A5", "CX", "active")],
        "account_id string, customer_id string, status string",
    )
    cust = spark.createDataFrame([("C1", 7), ("C2", 80), ("C3", 1), ("C4", 1)], "customer_id string, tenure_months bigint")
    subs = spark.createDataFrame(
        [("A1", "PROD_INT"), ("A2", "PROD_MOB"), ("A2", "PROD_INT"), ("A3", "PROD_INT"),
         ("A4", "PROD_MOB"), ("A4", "PROD_TV"), ("A4", "PROD_VOICE"), ("A5", "PROD_INT")],
        "account_id string, product_id string",
    )
    got = {r.account_id: r for r in churn.cross_sell(acc, cust, subs, "2026-06-30").collect()}
    assert set(got) == {"A1", "A2"}
    assert (got["A1"].recommended_product_id, got["A1"].recommended_promotion_id, got["A1"].score) == ("PROD_MOB", "PROMO_XSELL_1", 0.435)
    assert (got["A2"].recommended_product_id, got["A2"].score) == ("PROD_TV", 0.7)


def brute_sessions(views, gap):
    out = {}
    for cust in {v[0] for v in views}:
        vs = sorted((v for v in views if v[0] == cust), key=lambda v: (v[2], v[1]))
        cur = None
        for v in vs:
            if cur is None or (v[2] - cur[-1][2]).total_seconds() >= gap:
                cur = [v]
                out.setdefault(cust, []).append(cur)
            else:
                cur.append(v)
    return {(c, s[0][2], s[-1][2], s[0][3], s[-1][3], len(s)) for c, ss in out.items() for s in ss}


def brute_bm25(docs, query, k1=1.2, b=0.75):
    import re

    tok = lambda s: re.findall(r"[^\W_]+", s.lower())
    toks = {d: tok(t) for d, t in docs.items()}
    n_docs = len(docs)
    avgdl = sum(len(t) for t in toks.values()) / n_docs
    scores = {}
    for d, t in toks.items():
        s = 0.0
        for q in set(tok(query)):
            n = sum(1 for x in toks.values() if q in x)
            f = t.count(q)
            if n and f:
                idf = math.log(1 + (n_docs - n + 0.5) / (n + 0.5))
                s += idf * f * (k1 + 1) / (f + k1 * (1 - b + b * len(t) / avgdl))
        scores[d] = s
    return sorted(((d, s) for d, s in scores.items() if s > 0), key=lambda x: (-x[1], x[0]))


def test_usage_summary_counts_missing_as_zero(spark):
    daily = spark.createDataFrame(
        [("A1", D(2026, 6, 1), 1.5, None), ("A1", D(2026, 6, 1), 1.5, None), ("A1", D(2026, 6, 2), None, 10)],
        "account_id string, usage_date date, gb_used double, minutes_used bigint",
    )
    acc = spark.createDataFrame([("A1",), ("A2",)], "account_id string")
    got = {r.account_id: r for r in lookups.usage_summary(daily, acc).collect()}
    assert (got["A1"].days, got["A1"].gb_total, got["A1"].gb_avg, got["A1"].minutes_total, got["A1"].minutes_peak) == (2, 1.5, 0.75, 10, 10)
    assert (got["A2"].days, got["A2"].gb_total, got["A2"].minutes_avg) == (0, 0.0, 0.0)


def test_traverse_follows_named_edges(spark):
    from custlake.operators.graph import edges, traverse

    def df(rows, schema):
        return spark.createDataFrame(rows, schema)

    empty = lambda name: spark.createDataFrame([], SCHEMAS[name])
    t = {name: empty(name) for name in SCHEMAS}
    t["dim_account"] = df([("A1", "C1", "active", D(2026, 1, 1), True, False, "A", None, 0)], SCHEMAS["dim_account"])
    t["fact_work_order"] = df(
        [("W1", "A1", "Repair", D(2026, 6, 1), None, "open", "High", None, [("P1", "2026-06-02 10:00", "TBD", "scheduled", "T")]),
         ("W2", "A2", "Install", D(2026, 6, 1), None, "open", "Low", None, [])],
        SCHEMAS["fact_work_order"],
    )
    e = edges(t)
    rows = traverse(e, ["owns", "has_work_order", "has_appointment"]).collect()
    assert [tuple(r) for r in rows] == [("C1", "A1", "W1", "P1")]
    assert traverse(e, ["has_work_order"], spark.createDataFrame([("A2",)], "id string")).collect() == [("A2", "W2")]


def test_csv_table_reader_treats_missing_file_as_no_table(spark, tmp_path):
    from custlake.sources.tables import read_csv_table

    folder = str(tmp_path)
    assert read_csv_table(spark, folder, "fact_offer") is None
    rows = [("O1", "A1", "PROMO_RET_1", D(2026, 6, 1), "accepted", "web")]
    spark.createDataFrame(rows, SCHEMAS["fact_offer"]).write.option("header", "true").csv(f"{folder}/fact_offer.csv")
    got = read_csv_table(spark, folder, "fact_offer", ["offer_id", "presented_date"]).collect()
    assert [tuple(r) for r in got] == [("O1", D(2026, 6, 1))]


def test_session_funnel_reconciles_with_sessions(spark, sf001):
    from custlake.plans import jobs

    sessions = jobs.web_sessions(spark, sf001)
    funnel = jobs.session_funnel(spark, sf001).collect()
    assert sum(r.sessions for r in funnel) == sessions.count()
    assert sum(r.page_views for r in funnel) == sessions.agg(F.sum("page_views")).first()[0]
    for r in funnel:
        assert r.converted_sessions <= r.authenticated_sessions <= r.sessions


def test_paths_count_every_chain_between_two_entities(spark):
    rows = [("has_subscription", "A1", "S1"), ("has_subscription", "A1", "S2"), ("has_subscription", "A2", "S3"),
            ("on_plan", "S1", "P"), ("on_plan", "S2", "P"), ("on_plan", "S9", "P"), ("billed", "A1", "I1")]
    edges = spark.createDataFrame(rows, "edge_type string, src_id string, dst_id string")
    got = graph.connect_by_paths(edges, {"plan": ["has_subscription", "on_plan"], "bill": ["billed"]}).collect()
    assert {tuple(r) for r in got} == {("plan", "A1", "P", 2), ("bill", "A1", "I1", 1)}
