"""The trained churn model beats chance on holdout, is saved as a new version and scores every account."""

import tempfile

from custlake.operators import churn
from custlake.plans import jobs
from custlake.sources.tables import Lake


def test_train_save_load_and_score(spark, sf001):
    lake = Lake(spark, sf001)
    feats = jobs._features(lake).select(*churn.FEATURE_COLUMNS)
    split = churn.stratified_split(feats)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/models"
    first = churn.train_churn(spark, feats, split, root).first()
    assert first.model_version == 1 and 0.6 < first.auc <= 1.0
    assert first.train_rows + first.test_rows == feats.count()
    second = churn.train_churn(spark, feats, split, root, max_iter=5).first()
    assert second.model_version == 2 and churn.latest_version(spark, root) == 2
    model, importances = churn.load_model(spark, root, 2)
    assert set(importances) == set(churn.FEATURES)
    scores = churn.score_churn(feats, model, importances, "2026-06-30")
    rows = scores.collect()
    assert len(rows) == feats.count()
    for r in rows:
        band = "High" if r.churn_probability >= 0.55 else "Medium" if r.churn_probability >= 0.30 else "Low"
        assert r.risk_band == band and round(r.churn_probability, 3) == r.churn_probability
        assert (r.top_reason == "stable account") == (band == "Low")
