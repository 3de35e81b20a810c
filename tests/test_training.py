"""What the churn model is fitted on, and how its tables are joined."""

import datetime as dt
import re
from types import SimpleNamespace

import pytest

from custlake.operators import churn
from custlake.plans import jobs
from custlake.sources.schemas import SCHEMAS


def test_a_fit_does_not_carry_the_steps_behind_its_rows(spark, tmp_path, monkeypatch):
    class Fitted(Exception):
        pass

    class Plan:
        def __init__(self, stages):
            pass

        def fit(self, train):
            raise Fitted(train._jdf.queryExecution().optimizedPlan().toString(), train.count())

    monkeypatch.setattr(churn, "Pipeline", Plan)
    rows = [(f"A{k}", k % 2, *[float(k)] * len(churn.FEATURES)) for k in range(8)]
    features = spark.createDataFrame(rows, ["account_id", "churn_label", *churn.FEATURES])
    split = spark.createDataFrame([(f"A{k}", "test" if k < 2 else "train") for k in range(8)], "account_id string, split string")
    with pytest.raises(Fitted) as found:
        churn.train_churn(spark, features, split, str(tmp_path))
    plan, rows = found.value.args
    assert rows == 6 and "Join" not in plan and "InMemoryRelation" not in plan


def test_a_fit_has_no_more_tasks_than_its_rows_need(spark, tmp_path, monkeypatch):
    class Fitted(Exception):
        pass

    class Plan:
        def __init__(self, stages):
            pass

        def fit(self, train):
            raise Fitted(train.rdd.getNumPartitions(), train.count())

    monkeypatch.setattr(churn, "Pipeline", Plan)
    monkeypatch.setattr(churn, "FIT_ROWS", 10)
    rows = [(f"A{k}", k % 2, *[float(k)] * len(churn.FEATURES)) for k in range(100)]
    features = spark.createDataFrame(rows, ["account_id", "churn_label", *churn.FEATURES]).repartition(50)
    split = features.selectExpr("account_id", "'train' AS split")
    with pytest.raises(Fitted) as found:
        churn.train_churn(spark, features, split, str(tmp_path))
    assert found.value.args == (11, 100)


def test_no_table_with_a_row_per_account_or_customer_is_broadcast(spark):
    # Rows made up for the test: one per table, so small that Spark would broadcast each by itself.
    known = {
        "account_id": "A1", "customer_id": "C1", "geo_id": "G1", "status": "open", "paid": False, "product_id": "PROD_INT",
        "plan_id": "P1", "code": "P1", "kind": "plan", "start_time": dt.datetime(2026, 6, 29), "contact_id": "K1", "invoice_id": "I1",
    }
    tables = {
        name: spark.createDataFrame([tuple(known.get(f.name) for f in schema)], schema).repartition(2) for name, schema in SCHEMAS.items()
    }
    profiles = jobs._profiles(SimpleNamespace(**tables))
    assert len(profiles.collect()) == 1
    plan = profiles._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"BroadcastHashJoin \[(\w+?)#", plan)) <= {"geo_id", "plan_id", "device_id"}
    assert {"account_id", "customer_id"} <= set(re.findall(r"SortMergeJoin \[(\w+?)#", plan))
