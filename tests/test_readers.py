"""Readers match columns by name and refuse a table that lacks one."""

import pytest

from custlake.operators.profile import with_product_names
from custlake.sources.schemas import SCHEMAS
from custlake.sources.tables import read_csv_table, read_table


def test_csv_columns_are_matched_by_header(spark, tmp_path):
    names = [f.name for f in SCHEMAS["fact_offer"].fields][::-1]
    (tmp_path / "fact_offer.csv").write_text(",".join(names) + "\n" + ",".join("2026-01-02" if n == "presented_date" else f"the {n}" for n in names) + "\n")
    row = read_csv_table(spark, str(tmp_path), "fact_offer").first()
    assert (row.offer_id, row.promotion_id) == ("the offer_id", "the promotion_id")


def test_renamed_column_is_refused(spark, tmp_path):
    spark.createDataFrame([("a",)], "offer string").write.parquet(str(tmp_path / "fact_offer.parquet"))
    with pytest.raises(ValueError, match="offer_id"):
        read_table(spark, str(tmp_path), "fact_offer")


def test_product_names_with_a_large_catalog(spark):
    catalog = spark.range(12_000).selectExpr("concat('P', id) code", "'product' kind", "concat('Name ', id) name")
    profiles = spark.createDataFrame([("a", "P11999, P3,X", "P7"), ("b", None, None)], "account_id string, product_list string, top_crosssell_product string")
    got = {r.account_id: tuple(r)[1:] for r in with_product_names(profiles, catalog).collect()}
    assert got == {"a": ("Name 11999, Name 3, X", "Name 7"), "b": (None, None)}
