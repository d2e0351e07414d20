"""Model-based jobs against their laws: cluster fixed point, forecast error, classifier ranking."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Observation
from pyspark.sql import functions as F

from stockgap.plans import daily_sql, models
from tests.compare import duck_connection
from tests.conftest import tables

TABLES = "sf0.01"


def _auc(score: np.ndarray, label: np.ndarray) -> float:
    """Area under the ROC curve by the rank-sum formula, ties averaged."""
    ranks = pd.Series(score).rank(method="average").to_numpy()
    pos = label.astype(bool)
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_store_clusters_are_a_kmeans_fixed_point(spark):
    d = tables(TABLES)
    got = models.store_failure_clusters(spark, d).toPandas()
    con = duck_connection(d)
    exact = con.execute("WITH " + daily_sql.RECONCILE_CTES + """
        , s AS (
          SELECT ship_to, count(*) FILTER (WHERE diff <> 0) AS failed, count(*) AS joined,
                 coalesce(sum(diff) FILTER (WHERE diff > 0), 0) AS short
          FROM joined WHERE dlv_type IN ('ZLFA', 'ZLFS') GROUP BY ship_to),
        u AS (
          SELECT ship_to, sum(dlv_qty) AS ordered, count(*) AS n, count(*) FILTER (WHERE dlv_type = 'ZLFS') AS z
          FROM usable WHERE dlv_type IN ('ZLFA', 'ZLFS') GROUP BY ship_to)
        SELECT ship_to, failed / joined, CASE WHEN ordered <> 0 THEN short / ordered ELSE 0 END, z / n
        FROM s JOIN u USING (ship_to)""").df()
    exact.columns = ["ship_to", "f_failed", "f_short", "f_zlfs"]
    merged = got.merge(exact, on="ship_to", suffixes=("", "_x"))
    assert len(merged) == len(got) == len(exact)
    for c in models.CLUSTER_FEATURES:
        assert np.allclose(merged[c], merged[c + "_x"])
    assert sorted(got.cluster.unique()) == list(range(6))
    x = got[models.CLUSTER_FEATURES].to_numpy()
    centroids = np.stack([x[got.cluster == k].mean(axis=0) for k in range(6)])
    assert (np.diff(centroids[:, 0]) > 0).all()
    dist = ((x[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    best = dist.min(axis=1)
    own = dist[np.arange(len(x)), got.cluster.to_numpy()]
    assert np.allclose(own, best, rtol=0, atol=1e-12)


def test_forecast_beats_the_seven_day_mean(spark):
    d = tables(TABLES)
    pred = models.shortfall_forecast(spark, d).toPandas()
    con = duck_connection(d)
    con.execute("CREATE TABLE f AS WITH " + daily_sql.RECONCILE_CTES + " SELECT * FROM failures")
    truth = con.execute("""
        WITH t AS (SELECT DISTINCT snapshot_day FROM demand_lines ORDER BY 1 DESC LIMIT 7),
        pairs AS (SELECT DISTINCT dlv_type, material FROM f WHERE snapshot_day < (SELECT min(snapshot_day) FROM t))
        SELECT t.snapshot_day, p.dlv_type, p.material,
               coalesce((SELECT greatest(shortfall, 0) FROM f WHERE f.snapshot_day = t.snapshot_day
                         AND f.dlv_type = p.dlv_type AND f.material = p.material), 0) AS y,
               coalesce((SELECT sum(greatest(shortfall, 0)) FROM f WHERE f.dlv_type = p.dlv_type
                         AND f.material = p.material AND f.snapshot_day BETWEEN t.snapshot_day - INTERVAL 7 DAY
                         AND t.snapshot_day - INTERVAL 1 DAY), 0) / 7.0 AS baseline
        FROM t, pairs p""").df()
    truth["snapshot_day"] = pd.to_datetime(truth.snapshot_day).dt.date
    pred["snapshot_day"] = pd.to_datetime(pred.snapshot_day).dt.date
    m = truth.merge(pred, on=["snapshot_day", "dlv_type", "material"], how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    assert (m.predicted >= 0).all()
    mae = (m.predicted - m.y).abs().mean()
    base = (m.baseline - m.y).abs().mean()
    assert mae <= 1.05 * base


def test_classifier_ranks_at_least_as_well_as_material_share(spark):
    d = tables(TABLES)
    scored = models.line_failure_classifier(spark, d).toPandas()
    assert scored.p_fail.between(0, 1).all()
    assert not scored.duplicated(["snapshot_day", "delivery", "item_no"]).any()
    lines = models.labelled_lines(spark, d).toPandas()
    test_start = sorted(lines.snapshot_day.unique())[-7]
    train = lines[lines.snapshot_day < test_start]
    share = train.groupby("material").label.mean()
    overall = train.label.mean()
    test = scored.merge(lines[["snapshot_day", "delivery", "item_no", "material"]],
                        on=["snapshot_day", "delivery", "item_no"])
    baseline = test.material.map(share).fillna(overall).to_numpy()
    label = test.label.to_numpy().astype(bool)
    assert _auc(test.p_fail.to_numpy(), label) >= _auc(baseline, label) - 0.02


def test_failure_model_scores_after_an_observed_query(spark):
    seen = Observation()
    spark.range(5).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 5}
    lines = spark.range(40).select(F.col("id").cast("double").alias("x"), (F.col("id") >= 20).alias("label"))
    rows = VectorAssembler(inputCols=["x"], outputCol="_x").transform(lines)
    scored = models.fit_failure_model(rows).transform(rows).collect()
    assert all((r["prediction"] == 1.0) == r["label"] for r in scored)
