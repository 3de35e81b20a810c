"""Sinks round-trip: exports read back to the source rows, and re-running a load changes nothing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from custlake.sources import landing
from custlake.sources.event_tables import load_event_tables
from custlake.sources.knowledge import load_knowledge
from custlake.sources.schemas import TABLES
from custlake.sources.tables import Lake


def fingerprint(df):
    """Multiset of whole rows, as (row hash, copies)."""
    cols = sorted(df.columns)
    return sorted(
        (r[0], r[1])
        for r in df.select(F.xxhash64(*[F.to_json(F.struct(c)) for c in cols]).alias("h")).groupBy("h").count().collect()
    )


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_export_reads_back_to_the_same_rows(spark, odd):
    lake = Lake(spark, odd)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names = ["fact_invoice", "fact_contact", "customer_events", "dim_geography", "fact_work_order"]
    tables = {n: lake.table(n) for n in names}
    report = {(r.table_name, r.format): r.row_count for r in landing.dataset_export(spark, tables, out).collect()}
    for n, df in tables.items():
        assert report[(n, "csv")] == report[(n, "parquet")] == df.count()
        assert fingerprint(spark.read.parquet(f"{out}/parquet/{n}")) == fingerprint(df)
        assert fingerprint(landing.read_csv_export(spark, out, n)) == fingerprint(df), n


def test_bronze_load_twice_equals_once_and_warns_on_missing(spark, odd):
    bronze = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    expected = list(TABLES) + ["fact_missing"]
    with pytest.warns(UserWarning, match="fact_missing"):
        first = {r.table_name: r for r in landing.bronze_load(spark, odd, bronze, expected).collect()}
    with pytest.warns(UserWarning):
        second = {r.table_name: r for r in landing.bronze_load(spark, odd, bronze, expected).collect()}
    assert first == second
    assert first["fact_missing"].present is False and first["fact_missing"].row_count is None
    lake = Lake(spark, odd)
    for name in TABLES:
        assert first[name].row_count == lake.table(name).count()
        assert fingerprint(spark.read.parquet(f"{bronze}/{name}")) == fingerprint(lake.table(name))
    gold = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    counts = {r.table_name: r.row_count for r in landing.gold_curation(spark, bronze, gold).collect()}
    lines = lake.fact_invoice.select(F.sum(F.coalesce(F.size("lines"), F.lit(0)))).first()[0]
    appts = lake.fact_work_order.select(F.sum(F.size("appointments"))).first()[0]
    assert counts["fact_invoice_line"] == lines and counts["fact_appointment"] == appts
    tbd = spark.read.parquet(f"{gold}/fact_appointment")
    assert tbd.filter(F.col("window_start").isNull()).count() <= appts


def test_event_tables_and_knowledge_reload_idempotently(spark, odd):
    lake = Lake(spark, odd)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    once = fingerprint(load_event_tables(spark, lake.customer_events, f"{out}/o", f"{out}/w"))
    twice = fingerprint(load_event_tables(spark, lake.customer_events, f"{out}/o", f"{out}/w"))
    assert once == twice
    distinct_outage = lake.customer_events.filter(F.col("event_type") == "outage").select("event_id").distinct().count()
    assert sum(c for _, c in once) == distinct_outage
    table = f"{out}/knowledge"
    k1 = fingerprint(load_knowledge(spark, lake.documents, table))
    k2 = fingerprint(load_knowledge(spark, lake.documents, table))
    assert k1 == k2 and sum(c for _, c in k1) == lake.documents.count()


def test_published_profile_is_reused_only_for_unchanged_inputs(spark):
    from custlake.plans import jobs

    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in jobs.PROFILE_INPUTS:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{landing}/{name}.parquet")
    first = jobs.current_profiles(spark, landing)
    n = first.count()
    again = jobs.current_profiles(spark, landing)
    assert again.inputFiles() == first.inputFiles() and again.count() == n
    dropped = spark.read.parquet(f"{source}/dim_account.parquet").orderBy("account_id").first().account_id
    spark.read.parquet(f"{source}/dim_account.parquet").filter(F.col("account_id") != dropped).write.mode("overwrite").parquet(
        f"{landing}/dim_account.parquet"
    )
    rebuilt = jobs.current_profiles(spark, landing)
    assert rebuilt.count() == n - 1
    assert rebuilt.filter(F.col("account_id") == dropped).count() == 0


def test_entity_graph_vertices_cover_edges_and_entities(spark, odd):
    from custlake.plans import jobs
    from custlake.session import source_tag, work_dir

    edges = jobs.entity_graph(spark, odd)
    vertices = spark.read.parquet(work_dir(spark, "graph", source_tag(odd), "vertices"))
    assert vertices.count() == vertices.select("type", "id").distinct().count()
    ends = edges.select(F.col("src_type").alias("type"), F.col("src_id").alias("id")).unionByName(
        edges.select(F.col("dst_type").alias("type"), F.col("dst_id").alias("id"))
    )
    assert ends.join(vertices, ["type", "id"], "left_anti").count() == 0
    customers = Lake(spark, odd).dim_customer.select(F.lit("customer").alias("type"), F.col("customer_id").alias("id"))
    assert customers.join(vertices, ["type", "id"], "left_anti").count() == 0
    assert edges.count() == edges.select("edge_type", "src_id", "dst_id").distinct().count()
    assert edges.filter(F.col("src_id").isNull() | F.col("dst_id").isNull()).count() == 0


def test_profile_publish_replaces_and_keeps_one_row_per_account(spark, odd):
    from custlake.plans import jobs

    lake = Lake(spark, odd)
    known = lake.dim_account.join(lake.dim_customer.select("customer_id"), "customer_id", "left_semi")
    first = jobs.customer_360_build(spark, odd).count()
    second = jobs.customer_360_build(spark, odd)
    assert second.count() == first == known.count()
    assert second.select("account_id").distinct().count() == known.select("account_id").distinct().count()


def test_a_published_table_can_be_read_after_it_is_replaced(spark, tmp_path):
    from custlake.plans import jobs
    from custlake.session import source_tag, work_dir

    root = str(tmp_path)
    assert jobs.published(spark, root, "numbers") is None
    first = jobs.publish(spark.range(3), spark, root, "numbers")
    assert jobs.publish(spark.range(5), spark, root, "numbers").count() == 5
    assert first.count() == 3
    # A version that a crash left without Spark's mark does not count.
    os.makedirs(f"{work_dir(spark, 'gold', source_tag(root), 'numbers').removeprefix('file:')}/version=00000003")
    assert jobs.published(spark, root, "numbers").count() == 5
    assert jobs.publish(spark.range(7), spark, root, "numbers").count() == jobs.published(spark, root, "numbers").count() == 7


def test_a_failed_refresh_saves_its_report_and_raises(spark, tmp_path, monkeypatch):
    from custlake.plans import jobs, refresh

    monkeypatch.setattr(jobs, "landing_check", lambda spark, root: spark.range(1))
    with pytest.raises(RuntimeError, match="churn_model_training failed") as raised:
        refresh.full_refresh(spark, str(tmp_path))
    report = {r.step: r.status for r in spark.read.json(str(raised.value).rpartition(" ")[2]).collect()}
    assert report["landing_check"] == "succeeded" and report["churn_scoring"] == "skipped"
