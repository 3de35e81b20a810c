"""Churn and cross-sell: features, rule and logistic scores, model training and scoring, explanations.

Feature building is five per-key aggregates joined to the account; model
fitting and scoring run in MLlib on executors, so only fitted trees, AUC and
the nine means and deviations of the explanation step reach the driver.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from custlake.functions.time import AS_OF, as_date
from custlake.operators.facts import distinct_contacts, distinct_days

FEATURES = [
    "tenure_months", "autopay", "credit_risk", "product_count", "total_mrc",
    "unpaid_ct", "avg_uptime", "avg_latency", "avg_csat", "cancel_ct",
]
FEATURE_COLUMNS = ["account_id", "customer_id", *FEATURES, "churn_label"]

# Explanation table: feature, direction (+1 raises risk), reason label, in tie order.
REASONS = [
    ("tenure_months", -1, "short tenure"),
    ("autopay", -1, "no autopay"),
    ("credit_risk", 1, "credit risk"),
    ("unpaid_ct", 1, "unpaid invoices"),
    ("avg_uptime", -1, "degraded service"),
    ("avg_latency", 1, "high latency"),
    ("avg_csat", -1, "low satisfaction"),
    ("cancel_ct", 1, "cancellation intent"),
    ("product_count", -1, "few products"),
]
STABLE = "stable account"

# A task of a model fit reads about FIT_ROWS rows; fits of few rows may have up to FIT_TASKS tasks.
FIT_ROWS = 50_000
FIT_TASKS = 8

# Add-on products in cross-sell priority order: product, promotion, rationale.
ADDONS = [
    ("PROD_MOB", "PROMO_XSELL_1", "Internet customer without mobile"),
    ("PROD_TV", "PROMO_XSELL_2", "Eligible for TV + internet bundle"),
    ("PROD_VOICE", None, "Add home phone to bundle"),
]


def account_features(
    accounts: DataFrame,
    customers: DataFrame,
    summary: DataFrame,
    invoices: DataFrame,
    daily: DataFrame,
    contacts: DataFrame,
) -> DataFrame:
    """The ten model features and the label per account whose customer exists.

    Also carries ``status`` and ``credit_class`` for the rule and logistic
    scores.  Defaults stand in where an account has no rows: no products,
    no unpaid bills, 100 uptime, 20 ms latency, CSAT 5, no cancel requests.
    Tables with a row per account or customer are merged here and below, as a
    broadcast, which Spark chooses by the size of the compressed files, would
    send them whole to the driver.
    """
    base = accounts.select("account_id", "customer_id", "status", "autopay", "credit_class", "churn_label").join(
        customers.select("customer_id", "tenure_months").hint("merge"), "customer_id", "inner"
    )
    unpaid = invoices.filter(~F.col("paid")).groupBy("account_id").agg(F.count(F.lit(1)).alias("unpaid_ct"))
    quality = distinct_days(daily).groupBy("account_id").agg(
        F.avg("uptime_pct").alias("avg_uptime"), F.avg("latency_ms").alias("avg_latency")
    )
    per_customer = (
        distinct_contacts(contacts)
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.avg("survey.csat").alias("avg_csat"),
            F.count_if(F.col("reason") == "cancel_request").alias("cancel_ct"),
        )
    )
    joined = (
        base.join(per_customer.hint("merge"), "customer_id", "left")
        .join(summary.select("account_id", "active_products", "total_mrc").hint("merge"), "account_id", "left")
        .join(unpaid.hint("merge"), "account_id", "left")
        .join(quality.hint("merge"), "account_id", "left")
    )
    return joined.select(
        "account_id",
        "customer_id",
        "tenure_months",
        F.when(F.col("autopay"), 1).otherwise(0).alias("autopay"),
        F.when(F.col("credit_class") == "A", 0).when(F.col("credit_class") == "B", 1).otherwise(2).alias("credit_risk"),
        F.coalesce("active_products", F.lit(0)).cast("long").alias("product_count"),
        F.coalesce("total_mrc", F.lit(0.0)).alias("total_mrc"),
        F.coalesce("unpaid_ct", F.lit(0)).cast("long").alias("unpaid_ct"),
        F.coalesce("avg_uptime", F.lit(100.0)).alias("avg_uptime"),
        F.coalesce("avg_latency", F.lit(20.0)).alias("avg_latency"),
        F.coalesce("avg_csat", F.lit(5.0)).alias("avg_csat"),
        F.coalesce("cancel_ct", F.lit(0)).cast("long").alias("cancel_ct"),
        "churn_label",
        "status",
        "credit_class",
    )


def risk_band(prob: Column) -> Column:
    return F.when(prob >= 0.55, "High").when(prob >= 0.30, "Medium").otherwise("Low")


def rule_churn_score(features: DataFrame, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Additive rule score in exact hundredths, clipped to [0.01, 0.98], with band and first reason."""
    f = features
    hundredths = (
        F.lit(10)
        + F.when(f.status == "suspended", 25).otherwise(0)
        + F.least(f.unpaid_ct, F.lit(3)) * 10
        + F.when(f.avg_uptime < 99, 20).otherwise(0)
        + F.when(f.avg_csat <= 2.5, 20).otherwise(0)
        + F.when(f.cancel_ct > 0, 25).otherwise(0)
        + F.when(f.tenure_months < 6, 10).otherwise(0)
        - F.when(f.tenure_months > 48, 5).otherwise(0)
        + F.when(f.autopay == 0, 5).otherwise(0)
    )
    clipped = F.least(F.greatest(hundredths, F.lit(1)), F.lit(98))
    reason = (
        F.when(f.status == "suspended", "account suspended")
        .when(f.unpaid_ct > 0, "unpaid invoices")
        .when(f.avg_uptime < 99, "degraded service")
        .when(f.avg_csat <= 2.5, "low satisfaction")
        .when(f.cancel_ct > 0, "cancellation intent")
        .when(f.tenure_months < 6, "new/short tenure")
        .otherwise(STABLE)
    )
    return f.select(
        "customer_id",
        "account_id",
        (clipped / F.lit(100.0)).alias("churn_probability"),
        F.when(clipped >= 55, "High").when(clipped >= 30, "Medium").otherwise("Low").alias("risk_band"),
        reason.alias("top_reason"),
        F.lit(as_date(as_of)).alias("scored_date"),
    )


def churn_propensity(features: DataFrame) -> DataFrame:
    """Fixed-coefficient logistic churn probability, without any random draw.

    The coefficients have two decimals, so z is summed in integer hundredths
    and divided once: accounts whose coefficients add up to the same z get the
    same score exactly, which keeps ties intact for ranking and AUC.
    """
    f = features
    z_hundredths = (
        F.lit(-190)
        + F.least(f.unpaid_ct, F.lit(3)) * 55
        + F.when(f.avg_uptime < 99, 110).otherwise(0)
        + F.when(f.avg_csat <= 2.5, 100).otherwise(0)
        + F.when(f.cancel_ct > 0, 160).otherwise(0)
        + F.when(f.tenure_months < 6, 80).otherwise(0)
        - F.when(f.tenure_months > 48, 60).otherwise(0)
        + F.when(f.autopay == 0, 40).otherwise(0)
        + F.when(f.credit_class == "B", 30).when(f.credit_class == "C", 70).otherwise(0)
    )
    return f.select("account_id", (z_hundredths / F.lit(100.0)).alias("z")).withColumn(
        "propensity", 1.0 / (1.0 + F.exp(-F.col("z")))
    )


def _ownership(accounts: DataFrame, customers: DataFrame, subs: DataFrame) -> DataFrame:
    """Eligible accounts with add-on ownership flags over subscriptions of any status."""
    owned = subs.groupBy("account_id").agg(
        *[F.max(F.col("product_id") == p).alias(f"_has_{p}") for p, _, _ in ADDONS]
    )
    return (
        accounts.filter(F.col("status") != "cancelled")
        .select("account_id", "customer_id")
        .join(customers.select("customer_id", "tenure_months").hint("merge"), "customer_id", "inner")
        .join(owned.hint("merge"), "account_id", "inner")
    )


def cross_sell(
    accounts: DataFrame, customers: DataFrame, subs: DataFrame, as_of: dt.date | str = AS_OF
) -> DataFrame:
    """Each eligible account's first missing add-on with its promotion, rationale and score."""
    o = _ownership(accounts, customers, subs)

    def pick(i: int) -> Column:
        chain = None
        for p, promo, why in ADDONS:
            val = F.lit((p, promo, why)[i])
            cond = ~F.col(f"_has_{p}")
            chain = F.when(cond, val) if chain is None else chain.when(cond, val)
        return chain

    # (80 + tenure) / 200 has at most three decimals, so integer thousandths are exact.
    score = ((F.lit(80) + F.least(F.col("tenure_months"), F.lit(60))) * 5) / F.lit(1000.0)
    return o.filter(~(F.col("_has_PROD_MOB") & F.col("_has_PROD_TV") & F.col("_has_PROD_VOICE"))).select(
        "account_id",
        pick(0).alias("recommended_product_id"),
        pick(1).cast("string").alias("recommended_promotion_id"),
        score.alias("score"),
        pick(2).alias("rationale"),
        F.lit(as_date(as_of)).alias("scored_date"),
    )


def offer_eligibility(accounts: DataFrame, customers: DataFrame | None, subs: DataFrame) -> DataFrame:
    """Every missing add-on per eligible account, numbered in cross-sell priority order."""
    if customers is None:
        owned = subs.groupBy("account_id").agg(
            *[F.max(F.col("product_id") == p).alias(f"_has_{p}") for p, _, _ in ADDONS]
        )
        o = accounts.filter(F.col("status") != "cancelled").select("account_id").join(owned, "account_id")
    else:
        o = _ownership(accounts, customers, subs)
    missing = F.array_compact(
        F.array(
            *[
                F.when(~F.col(f"_has_{p}"), F.struct(F.lit(p).alias("product_id"), F.lit(promo).cast("string").alias("promotion_id")))
                for p, promo, _ in ADDONS
            ]
        )
    )
    return o.select("account_id", F.posexplode(missing).alias("_pos", "_m")).select(
        "account_id",
        (F.col("_pos") + 1).cast("int").alias("priority"),
        F.col("_m.product_id").alias("product_id"),
        F.col("_m.promotion_id").alias("promotion_id"),
    )


def feature_moments(features: DataFrame) -> dict[str, tuple[float, float]]:
    """Population mean and deviation of each explained feature; a zero deviation becomes 1."""
    aggs = []
    for name, _, _ in REASONS:
        aggs += [F.avg(name).alias(f"m_{name}"), F.stddev_pop(name).alias(f"s_{name}")]
    row = features.agg(*aggs).first()
    out = {}
    for name, _, _ in REASONS:
        mean = row[f"m_{name}"] if row[f"m_{name}"] is not None else 0.0
        sd = row[f"s_{name}"]
        out[name] = (float(mean), 1.0 if not sd else float(sd))
    return out


def top_reason(
    features: DataFrame,
    bands: DataFrame,
    importances: dict[str, float] | None = None,
    moments: dict[str, tuple[float, float]] | None = None,
) -> DataFrame:
    """Largest standardized, direction-signed, importance-weighted feature; Low band is stable."""
    imp = {name: 1.0 for name, _, _ in REASONS}
    if importances:
        imp.update({k: float(v) for k, v in importances.items() if k in imp})
    mom = moments or feature_moments(features)
    terms = []
    for pos, (name, direction, label) in enumerate(REASONS):
        mean, sd = mom[name]
        contrib = (F.col(name) - F.lit(mean)) / F.lit(sd) * F.lit(float(direction)) * F.lit(imp[name])
        terms.append(F.struct(contrib.alias("c"), F.lit(-pos).alias("p"), F.lit(label).alias("label")))
    best = F.array_max(F.array(*terms))["label"]
    return features.join(bands.select("account_id", "risk_band").hint("merge"), "account_id", "left").select(
        "account_id", F.when(F.col("risk_band") == "Low", F.lit(STABLE)).otherwise(best).alias("top_reason")
    )


def stratified_split(
    features: DataFrame, label: str = "churn_label", test: float = 0.25, seed: int = 42, key: str = "account_id"
) -> DataFrame:
    """Exact stratified holdout: per label value, round-half-up(test x n) rows go to ``test``.

    Rows are ordered by a seeded hash of the key (ties by key), so the split
    depends only on the key, the seed and the class sizes.  The k-th smallest
    hash per class is found from a histogram over the top 16 hash bits
    (at most 65,536 buckets per class); only rows of the one bucket holding
    the boundary are ranked individually.  No task ever sees a whole class.
    """
    hashed = features.select(key, label, F.xxhash64(F.lit(seed), F.col(key)).alias("_h")).withColumn(
        "_b", F.shiftright("_h", 48)
    )
    counts = hashed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(label)
    frac = F.lit(Decimal(str(test))).cast("decimal(10,6)")
    bounds = (
        counts.withColumn("_before", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
        .withColumn("_k", F.round(F.sum("_cnt").over(whole).cast("decimal(20,0)") * frac, 0).cast("long"))
        .withColumn("_take", F.least(F.greatest(F.col("_k") - F.col("_before"), F.lit(0)), F.col("_cnt")))
        .select(label, "_b", "_cnt", "_take")
    )
    # One row per (class, bucket): bounded by 65,536 per class.
    rows = hashed.join(F.broadcast(bounds), [label, "_b"])
    settled = rows.filter((F.col("_take") == 0) | (F.col("_take") == F.col("_cnt"))).withColumn(
        "_test", F.col("_take") > 0
    )
    edge = rows.filter((F.col("_take") > 0) & (F.col("_take") < F.col("_cnt")))
    w = Window.partitionBy(label, "_b").orderBy("_h", key)
    edge = edge.withColumn("_test", F.row_number().over(w) <= F.col("_take"))
    return settled.unionByName(edge).select(
        key, label, F.when(F.col("_test"), "test").otherwise("train").alias("split")
    )


def roc_auc(scored: DataFrame, label: str, score: str) -> float | None:
    """Exact ROC AUC with ties counted half (trapezoids over every distinct score)."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0
    )
    data = scored.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label))
    return float(evaluator.evaluate(data))


def auc_summary(spark: SparkSession, scored: DataFrame, label: str = "churn_label", score: str = "score") -> DataFrame:
    """One row: class sizes, base rate and ROC AUC of ``score`` against ``label``."""
    counts = scored.agg(
        F.count_if(F.col(label) == 1).alias("positives"), F.count_if(F.col(label) == 0).alias("negatives")
    ).first()
    pos, neg = int(counts["positives"]), int(counts["negatives"])
    auc = roc_auc(scored.filter(F.col(label).isin(0, 1)), label, score) if pos and neg else None
    base = pos / (pos + neg) if pos + neg else None
    schema = "positives bigint, negatives bigint, base_rate double, auc double"
    return spark.createDataFrame([(pos, neg, base, auc)], schema)


# ---------------------------------------------------------------- model store

def _metrics_path(model_root: str, version: int) -> str:
    return f"{model_root}/v{version:06d}/metrics"


def model_drift(runs: DataFrame) -> DataFrame:
    """Feature means and band shares of the latest scoring run against the training run behind it.

    ``runs`` logs a row per run and account.  The training run is the latest
    that is not after the scoring run.  A value is NULL if its run is missing
    or has nothing to average.
    """
    latest = runs.where("run_type = 'scoring'").agg(F.max("run_date").alias("scored"))
    trained = runs.where("run_type = 'training'").join(latest, F.col("run_date") <= F.col("scored")).agg(F.max("run_date").alias("trained"))
    own = lambda kind, day: runs.where(F.col("run_type") == kind).join(day, F.col("run_date") == F.col(day.columns[0]), "left_semi")
    p = F.col("churn_probability")
    band = F.when(p >= 0.55, "High").when(p >= 0.30, "Medium").when(p.isNotNull(), "Low")
    features = ["tenure_months", "autopay", "credit_risk", "product_count", "total_mrc", "unpaid_ct", "avg_uptime", "avg_latency", "avg_csat", "cancel_ct"]

    def values(run: DataFrame, name: str) -> DataFrame:
        means = [F.struct(F.lit("feature_mean").alias("measure"), F.lit(c).alias("name"), F.avg(c).alias("value")) for c in features]
        shares = [
            F.struct(F.lit("band_share").alias("measure"), F.lit(b).alias("name"), F.avg((band == b).cast("double")).alias("value"))
            for b in ("High", "Medium", "Low")
        ]
        return run.agg(F.array(*means, *shares).alias("rows")).select(F.inline("rows")).withColumnRenamed("value", name)

    both = values(own("training", trained), "training_value").join(values(own("scoring", latest), "scoring_value"), ["measure", "name"])
    return both.withColumn("change", F.col("scoring_value") - F.col("training_value"))


def latest_version(spark: SparkSession, model_root: str) -> int | None:
    """Highest saved model version under ``model_root``, or None."""
    try:
        row = spark.read.json(f"{model_root}/v*/metrics").agg(F.max("model_version")).first()
    except AnalysisException:
        return None
    return None if row is None or row[0] is None else int(row[0])


def train_churn(
    spark: SparkSession,
    features: DataFrame,
    split: DataFrame,
    model_root: str,
    seed: int = 42,
    max_iter: int = 100,
    max_depth: int = 3,
    step_size: float = 0.1,
) -> DataFrame:
    """Fit gradient-boosted trees on the training split, measure holdout AUC, save a new version.

    Returns one row: model_version, train_rows, test_rows, churn_rate, auc.
    The joined features are checkpointed first: each task of the many jobs of a fit
    then reports to the driver on these alone, not on all steps behind them.  There
    are no more tasks than the rows need, whatever the session's shuffle partitions.
    """
    joined = features.join(split.select("account_id", "split"), "account_id").persist()
    tasks = max(FIT_TASKS, joined.count() // FIT_ROWS + 1)
    data = (joined.coalesce(tasks) if joined.rdd.getNumPartitions() > tasks else joined).checkpoint()
    joined.unpersist()
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    gbt = GBTClassifier(
        labelCol="churn_label", featuresCol="features", seed=seed,
        maxIter=max_iter, maxDepth=max_depth, stepSize=step_size,
    )
    train = data.filter(F.col("split") == "train")
    test = data.filter(F.col("split") == "test")
    model = Pipeline(stages=[assembler, gbt]).fit(train)
    scored = model.transform(test).withColumn("_p", vector_to_array("probability")[1])
    auc = roc_auc(scored, "churn_label", "_p")
    sizes = data.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        F.avg("churn_label").alias("churn_rate"),
    ).first()
    version = (latest_version(spark, model_root) or 0) + 1
    path = f"{model_root}/v{version:06d}"
    model.write().overwrite().save(f"{path}/model")
    importances = dict(zip(FEATURES, [float(x) for x in model.stages[-1].featureImportances.toArray()]))
    row = (version, int(sizes["train_rows"]), int(sizes["test_rows"]), float(sizes["churn_rate"]), auc)
    schema = "model_version bigint, train_rows bigint, test_rows bigint, churn_rate double, auc double"
    result = spark.createDataFrame([row], schema)
    result.withColumn("importances", F.lit(json.dumps(importances))).coalesce(1).write.mode("overwrite").json(
        _metrics_path(model_root, version)
    )
    return result


def load_model(spark: SparkSession, model_root: str, version: int) -> tuple[PipelineModel, dict[str, float]]:
    model = PipelineModel.load(f"{model_root}/v{version:06d}/model")
    meta = spark.read.json(_metrics_path(model_root, version)).first()
    return model, json.loads(meta["importances"])


def score_churn(
    features: DataFrame,
    model: PipelineModel,
    importances: dict[str, float],
    as_of: dt.date | str = AS_OF,
) -> DataFrame:
    """Score every account with a fitted model: probability to 3 dp, band, top reason, date."""
    prob = F.round(vector_to_array("probability")[1], 3)
    scored = model.transform(features).select(
        "customer_id", "account_id", prob.alias("churn_probability")
    ).withColumn("risk_band", risk_band(F.col("churn_probability")))
    reasons = top_reason(features, scored.select("account_id", "risk_band"), importances)
    return scored.join(reasons.hint("merge"), "account_id").select(
        "customer_id", "account_id", "churn_probability", "risk_band", "top_reason",
        F.lit(as_date(as_of)).alias("scored_date"),
    )


def score_distribution(scores: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Row counts per risk band and per recommended product."""
    bands = scores.groupBy(F.col("risk_band").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    products = recommendations.groupBy(F.col("recommended_product_id").alias("value")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return bands.select(F.lit("risk_band").alias("dimension"), "value", "rows").unionByName(
        products.select(F.lit("recommended_product").alias("dimension"), "value", "rows")
    )



# Reference SQL (DuckDB, tables as views under their names), business date 2026-06-30.
CHURN_FEATURES_SQL = """
WITH priced AS (
  SELECT s.account_id, CAST(p.price AS DECIMAL(18,2)) + coalesce(CAST(d.price AS DECIMAL(18,2)), 0) AS mrc
  FROM fact_subscription s
  LEFT JOIN (SELECT code, price FROM product_catalog WHERE kind = 'plan') p ON p.code = s.plan_id
  LEFT JOIN (SELECT code, price FROM product_catalog WHERE kind = 'device') d ON d.code = s.device_id
  WHERE s.end_date IS NULL),
subs AS (SELECT account_id, count(*) AS product_count, CAST(sum(mrc) AS DOUBLE) AS total_mrc FROM priced GROUP BY account_id),
unpaid AS (SELECT account_id, count(*) AS unpaid_ct FROM fact_invoice WHERE NOT paid GROUP BY account_id),
q AS (SELECT account_id, avg(uptime_pct) AS avg_uptime, avg(latency_ms) AS avg_latency
      FROM (SELECT DISTINCT * FROM fact_account_daily) GROUP BY account_id),
c AS (SELECT customer_id, avg(survey.csat) AS avg_csat, count(*) FILTER (WHERE reason = 'cancel_request') AS cancel_ct
      FROM (SELECT DISTINCT ON (contact_id) * FROM fact_contact) WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT a.account_id, a.customer_id, k.tenure_months,
       CASE WHEN a.autopay THEN 1 ELSE 0 END AS autopay,
       CASE a.credit_class WHEN 'A' THEN 0 WHEN 'B' THEN 1 ELSE 2 END AS credit_risk,
       coalesce(product_count, 0) AS product_count, coalesce(total_mrc, 0.0) AS total_mrc,
       coalesce(unpaid_ct, 0) AS unpaid_ct, coalesce(avg_uptime, 100.0) AS avg_uptime,
       coalesce(avg_latency, 20.0) AS avg_latency, coalesce(avg_csat, 5.0) AS avg_csat,
       coalesce(cancel_ct, 0) AS cancel_ct, a.churn_label
FROM dim_account a JOIN dim_customer k USING (customer_id)
LEFT JOIN subs USING (account_id) LEFT JOIN unpaid USING (account_id) LEFT JOIN q USING (account_id)
LEFT JOIN c ON c.customer_id = a.customer_id
"""

RULE_CHURN_SCORE_SQL = f"""
WITH f AS ({CHURN_FEATURES_SQL}),
s AS (
  SELECT f.*, a.status,
         least(greatest(10 + CASE WHEN status = 'suspended' THEN 25 ELSE 0 END + 10 * least(unpaid_ct, 3)
                        + CASE WHEN avg_uptime < 99 THEN 20 ELSE 0 END + CASE WHEN avg_csat <= 2.5 THEN 20 ELSE 0 END
                        + CASE WHEN cancel_ct > 0 THEN 25 ELSE 0 END + CASE WHEN tenure_months < 6 THEN 10 ELSE 0 END
                        - CASE WHEN tenure_months > 48 THEN 5 ELSE 0 END + CASE WHEN autopay = 0 THEN 5 ELSE 0 END, 1), 98) AS h
  FROM f JOIN (SELECT account_id, status FROM dim_account) a USING (account_id))
SELECT customer_id, account_id, h / 100.0 AS churn_probability,
       CASE WHEN h >= 55 THEN 'High' WHEN h >= 30 THEN 'Medium' ELSE 'Low' END AS risk_band,
       CASE WHEN status = 'suspended' THEN 'account suspended' WHEN unpaid_ct > 0 THEN 'unpaid invoices'
            WHEN avg_uptime < 99 THEN 'degraded service' WHEN avg_csat <= 2.5 THEN 'low satisfaction'
            WHEN cancel_ct > 0 THEN 'cancellation intent' WHEN tenure_months < 6 THEN 'new/short tenure'
            ELSE 'stable account' END AS top_reason,
       DATE '2026-06-30' AS scored_date
FROM s
"""

CROSSSELL_SCORING_SQL = """
WITH o AS (
  SELECT account_id, bool_or(product_id = 'PROD_MOB') AS mob, bool_or(product_id = 'PROD_TV') AS tv,
         bool_or(product_id = 'PROD_VOICE') AS voice
  FROM fact_subscription GROUP BY account_id)
SELECT a.account_id,
       CASE WHEN NOT mob THEN 'PROD_MOB' WHEN NOT tv THEN 'PROD_TV' ELSE 'PROD_VOICE' END AS recommended_product_id,
       CASE WHEN NOT mob THEN 'PROMO_XSELL_1' WHEN NOT tv THEN 'PROMO_XSELL_2' END AS recommended_promotion_id,
       (80 + least(c.tenure_months, 60)) * 5 / 1000.0 AS score,
       CASE WHEN NOT mob THEN 'Internet customer without mobile' WHEN NOT tv THEN 'Eligible for TV + internet bundle'
            ELSE 'Add home phone to bundle' END AS rationale,
       DATE '2026-06-30' AS scored_date
FROM dim_account a JOIN dim_customer c USING (customer_id) JOIN o USING (account_id)
WHERE a.status <> 'cancelled' AND NOT (mob AND tv AND voice)
"""

CHURN_PROPENSITY_SQL = f"""
WITH f AS ({CHURN_FEATURES_SQL}),
z AS (
  SELECT f.account_id,
         -1.9 + 0.55 * least(unpaid_ct, 3) + CASE WHEN avg_uptime < 99 THEN 1.1 ELSE 0.0 END
         + CASE WHEN avg_csat <= 2.5 THEN 1.0 ELSE 0.0 END + CASE WHEN cancel_ct > 0 THEN 1.6 ELSE 0.0 END
         + CASE WHEN tenure_months < 6 THEN 0.8 ELSE 0.0 END - CASE WHEN tenure_months > 48 THEN 0.6 ELSE 0.0 END
         + CASE WHEN autopay = 0 THEN 0.4 ELSE 0.0 END
         + CASE a.credit_class WHEN 'B' THEN 0.3 WHEN 'C' THEN 0.7 ELSE 0.0 END AS z
  FROM f JOIN (SELECT account_id, credit_class FROM dim_account) a USING (account_id))
SELECT account_id, CAST(z AS DOUBLE) AS z, 1 / (1 + exp(-CAST(z AS DOUBLE))) AS propensity FROM z
"""

OFFER_ELIGIBILITY_SQL = """
WITH o AS (
  SELECT account_id, bool_or(product_id = 'PROD_MOB') AS mob, bool_or(product_id = 'PROD_TV') AS tv,
         bool_or(product_id = 'PROD_VOICE') AS voice
  FROM fact_subscription GROUP BY account_id),
m AS (
  SELECT a.account_id, 1 AS k, 'PROD_MOB' AS product_id, 'PROMO_XSELL_1' AS promotion_id FROM dim_account a JOIN o USING (account_id) WHERE a.status <> 'cancelled' AND NOT mob
  UNION ALL
  SELECT a.account_id, 2, 'PROD_TV', 'PROMO_XSELL_2' FROM dim_account a JOIN o USING (account_id) WHERE a.status <> 'cancelled' AND NOT tv
  UNION ALL
  SELECT a.account_id, 3, 'PROD_VOICE', NULL FROM dim_account a JOIN o USING (account_id) WHERE a.status <> 'cancelled' AND NOT voice)
SELECT account_id, CAST(row_number() OVER (PARTITION BY account_id ORDER BY k) AS INTEGER) AS priority, product_id, promotion_id
FROM m
"""

SCORE_DISTRIBUTION_SQL = f"""
SELECT 'risk_band' AS dimension, risk_band AS value, count(*) AS rows FROM ({RULE_CHURN_SCORE_SQL}) GROUP BY risk_band
UNION ALL
SELECT 'recommended_product', recommended_product_id, count(*) FROM ({CROSSSELL_SCORING_SQL}) GROUP BY recommended_product_id
"""

CHURN_AUC_SQL = f"""
WITH s AS (SELECT p.propensity AS score, f.churn_label AS y
           FROM ({CHURN_PROPENSITY_SQL}) p JOIN ({CHURN_FEATURES_SQL}) f USING (account_id)),
pos AS (SELECT score FROM s WHERE y = 1), neg AS (SELECT score FROM s WHERE y = 0),
n AS (SELECT (SELECT count(*) FROM pos) AS positives, (SELECT count(*) FROM neg) AS negatives)
SELECT positives, negatives,
       CASE WHEN positives + negatives = 0 THEN NULL ELSE CAST(positives AS DOUBLE) / (positives + negatives) END AS base_rate,
       CASE WHEN positives = 0 OR negatives = 0 THEN NULL ELSE
         (SELECT sum(CASE WHEN pos.score > neg.score THEN 1.0 WHEN pos.score = neg.score THEN 0.5 ELSE 0.0 END)
          FROM pos, neg) / (CAST(positives AS DOUBLE) * negatives) END AS auc
FROM n
"""
