"""The ordered batch refresh: landing check, bronze, gold, churn model, scores, cross-sell, profile.

Each step starts only after the previous one succeeded.  When a step fails, the
report marks the rest as skipped and is saved, and the chain raises an error, so a
scheduler sees the failure.
"""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from custlake.plans import jobs
from custlake.session import source_tag, work_dir

log = logging.getLogger(__name__)


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole batch chain on a landing folder and report each step."""
    gold = work_dir(spark, "gold", source_tag(root), "layer")
    steps = [
        ("landing_check", lambda: jobs.landing_check(spark, root)),
        ("bronze_load", lambda: jobs.bronze_load(spark, root)),
        ("gold_curation", lambda: jobs.gold_curation(spark, root)),
        ("churn_model_training", lambda: jobs.churn_model_training(spark, gold)),
        ("churn_scoring", lambda: jobs.churn_scoring(spark, gold)),
        ("crosssell_scoring", lambda: jobs.crosssell_scoring(spark, gold)),
        ("customer_360_build", lambda: jobs.customer_360_build(spark, gold)),
    ]
    report, failed = [], False
    for name, step in steps:
        if failed:
            report.append((name, "skipped", None, None))
            continue
        start = time.time()
        try:
            rows = step().count()
            report.append((name, "succeeded", rows, round(time.time() - start, 3)))
        except Exception as exc:
            log.exception("step %s failed", name)
            report.append((name, f"failed: {type(exc).__name__}", None, round(time.time() - start, 3)))
            failed = True
    table = spark.createDataFrame(report, "step string, status string, row_count bigint, seconds double")
    if failed:
        path = work_dir(spark, "refresh_reports", source_tag(root), uuid.uuid4().hex)
        table.coalesce(1).write.json(path)
        raise RuntimeError(f"{next(name for name, status, *_ in report if status.startswith('failed'))} failed; the report is in {path}")
    return table
