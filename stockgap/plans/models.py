"""Learned views of the reconciliation: store clusters, shortfall forecast, line failure scores.

Features are built with DataFrame aggregates; models come from Spark ML
(k-means, logistic regression), so training runs distributed. Only model
parameters (six centroids, a few coefficients) ever reach the driver.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockgap.operators.outcomes import line_outcomes
from stockgap.plans.daily import failures, reconciliation
from stockgap.rules import DEFAULT_REPORTED_TYPES
from stockgap.session import ensure_checkpoint_dir, work_folder
from stockgap.sources.tables import Feeds

CLUSTER_FEATURES = ["f_failed", "f_short", "f_zlfs"]
N_CLUSTERS = 6
CLUSTER_SEED = 7


def store_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store over all days (ZLFA and ZLFS): failed-line share, short-unit share, ZLFS share."""
    lines = line_outcomes(reconciliation(spark, tables_dir).joined)
    n = F.col("n_copies")
    per = (lines.where(F.col("dlv_type").isin(*DEFAULT_REPORTED_TYPES))
           .groupBy("ship_to").agg(
               F.sum(F.col("n_joined") * n).alias("_joined"),
               F.sum(F.col("n_failed") * n).alias("_failed"),
               F.sum(F.col("short_units") * n).alias("_short"),
               F.sum(F.col("dlv_qty") * n).alias("_ordered"),
               F.sum(n).alias("_lines"),
               F.sum(F.when(F.col("dlv_type") == "ZLFS", n).otherwise(0)).alias("_zlfs")))
    return per.select(
        "ship_to",
        (F.col("_failed") / F.col("_joined")).cast("double").alias("f_failed"),
        F.when(F.col("_ordered") != 0, F.col("_short") / F.col("_ordered")).otherwise(0.0)
        .cast("double").alias("f_short"),
        (F.col("_zlfs") / F.col("_lines")).cast("double").alias("f_zlfs"))


def _sq_distance(center: tuple[float, ...]) -> Column:
    return sum(((F.col(c) - F.lit(v)) * (F.col(c) - F.lit(v)) for c, v in zip(CLUSTER_FEATURES, center)),
               F.lit(0.0))


def nearest(centers: list[tuple[float, ...]]) -> Column:
    """Index of the nearest center by Euclidean distance; ties go to the lower index."""
    best, best_d = F.lit(0), _sq_distance(centers[0])
    for i, c in enumerate(centers[1:], start=1):
        d = _sq_distance(c)
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return best


def _centroids(assigned: DataFrame, k: int) -> dict[int, tuple[tuple[float, ...], int]]:
    rows = (assigned.groupBy("cluster")
            .agg(*[F.avg(c).alias(c) for c in CLUSTER_FEATURES], F.count(F.lit(1)).alias("n"))
            .collect())
    return {r["cluster"]: (tuple(float(r[c]) for c in CLUSTER_FEATURES), r["n"]) for r in rows}


def cluster_stores(features: DataFrame, k: int = N_CLUSTERS, seed: int = CLUSTER_SEED) -> DataFrame:
    """k-means clusters of stores, numbered by ascending centroid ``f_failed``.

    Spark ML's k-means (k-means|| start) finds the clustering; Lloyd rounds
    then run to an exact fixed point, so each centroid is the mean of its
    stores and each store sits with its nearest centroid. Fewer different stores
    than clusters is an error.
    """
    if features.select(*CLUSTER_FEATURES).distinct().limit(k).count() < k:
        raise ValueError(f"{k} clusters need at least {k} stores that fail differently")
    vec = VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="_vec").transform(features)
    model = KMeans(k=k, seed=seed, featuresCol="_vec", maxIter=100, tol=0.0).fit(vec)
    centers = [tuple(float(x) for x in c) for c in model.clusterCenters()]
    while True:
        assigned = features.withColumn("cluster", nearest(centers))
        stats = _centroids(assigned, len(centers))
        new = []
        for i in range(len(centers)):
            if i in stats:
                new.append(stats[i][0])
            else:
                # An emptied cluster restarts at the store farthest from its own centroid.
                far = (assigned.withColumn("_d", F.least(*[_sq_distance(c) for c in centers]))
                       .orderBy(F.col("_d").desc(), "ship_to").select(*CLUSTER_FEATURES).first())
                new.append(tuple(float(far[c]) for c in CLUSTER_FEATURES))
        order = sorted(range(len(new)), key=lambda i: (new[i][0], i))
        new = [new[i] for i in order]
        moved = (features.withColumn("_old", nearest(centers)).withColumn("_new", nearest(new))
                 .select(F.col("_old").alias("o"), F.col("_new").alias("n")))
        remap = F.create_map(*[x for new_i, old_i in enumerate(order) for x in (F.lit(old_i), F.lit(new_i))])
        changed = moved.where(F.element_at(remap, F.col("o")) != F.col("n")).count()
        centers = new
        if changed == 0 and len(stats) == len(centers):
            break
    return features.withColumn("cluster", nearest(centers).cast("int"))


def store_failure_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores grouped into six clusters by how their deliveries fail."""
    ensure_checkpoint_dir(spark)
    feats = store_features(spark, tables_dir).checkpoint()
    return cluster_stores(feats).select("ship_to", *CLUSTER_FEATURES, "cluster")


TEST_DAYS = 7
FORECAST_LOOKBACK_DAYS = 14


def _last_days(spark: SparkSession, tables_dir: str, n: int) -> list:
    """The last ``n`` snapshot days of the demand history (a short list of dates)."""
    days = (Feeds(spark, tables_dir).demand.select("snapshot_day").distinct()
            .orderBy(F.col("snapshot_day").desc()).limit(n).collect())
    return sorted(r[0] for r in days)


def shortfall_forecast(spark: SparkSession, tables_dir: str,
                       lookback_days: int = FORECAST_LOOKBACK_DAYS) -> DataFrame:
    """Next-day shortfall forecast per material and type for the last seven history days.

    The forecast for day d is the median of the (non-negative) daily shortfall
    over the ``lookback_days`` calendar days before d, days without failures
    counting as 0: the median is what minimises absolute error, and most
    materials fail on few days.
    """
    test_days = _last_days(spark, tables_dir, TEST_DAYS)
    fails = failures(spark, tables_dir)
    first = F.lit(test_days[0]).cast("date")
    pairs = fails.where(F.col("snapshot_day") < first).select("dlv_type", "material").distinct()
    day_array = F.array(*[F.lit(d).cast("date") for d in test_days])
    grid = pairs.select("dlv_type", "material", F.explode(day_array).alias("snapshot_day"))
    positive = fails.where(F.col("shortfall") > 0)
    reach = F.filter(day_array, lambda d: (F.col("snapshot_day") < d)
                     & (F.col("snapshot_day") >= F.date_sub(d, lookback_days)))
    contrib = positive.select("dlv_type", "material", F.col("shortfall").alias("y"),
                              F.explode(reach).alias("target_day"))
    hist = (contrib.groupBy("dlv_type", "material", "target_day")
            .agg(F.sort_array(F.collect_list("y")).alias("_ys")))
    padded = F.concat(F.array_repeat(F.lit(0).cast("bigint"), F.lit(lookback_days) - F.size("_ys")), F.col("_ys"))
    lo, hi = (lookback_days + 1) // 2, lookback_days // 2 + 1
    median = (F.element_at(padded, lo) + F.element_at(padded, hi)).cast("double") / 2.0
    preds = hist.select("dlv_type", "material", F.col("target_day").alias("snapshot_day"),
                        median.alias("predicted"))
    return (grid.join(preds, ["dlv_type", "material", "snapshot_day"], "left")
            .select("snapshot_day", "dlv_type", "material",
                    F.coalesce(F.col("predicted"), F.lit(0.0)).alias("predicted")))


# Pseudo-count pulling a rarely seen material's or store's failure rate towards the overall rate.
SMOOTHING = 20.0


def labelled_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable ZLFA and ZLFS lines, one row per (day, delivery, item), labelled by failure."""
    lines = line_outcomes(reconciliation(spark, tables_dir).joined)
    return (lines.where(F.col("dlv_type").isin(*DEFAULT_REPORTED_TYPES))
            .groupBy("snapshot_day", "delivery", "item_no")
            .agg(F.max("any_short").alias("label"), F.min("material").alias("material"),
                 F.min("ship_to").alias("ship_to"), F.min("dlv_type").alias("dlv_type"),
                 F.max("dlv_qty").alias("dlv_qty")))


def _rates(history: DataFrame, key: str) -> DataFrame:
    return (history.groupBy(key)
            .agg(F.count(F.lit(1)).alias(f"_{key}_n"), F.sum(F.col("label").cast("int")).alias(f"_{key}_f"))
            .select(key, f"_{key}_n", f"_{key}_f"))


def _encode(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Feature columns of ``lines`` from failure rates observed in ``history``."""
    p0 = F.coalesce(history.select(F.avg(F.col("label").cast("double"))).scalar(), F.lit(0.5))
    out = lines
    for key in ("material", "ship_to"):
        out = out.join(_rates(history, key), key, "left")
        n = F.coalesce(F.col(f"_{key}_n"), F.lit(0))
        f = F.coalesce(F.col(f"_{key}_f"), F.lit(0))
        rate = (f + F.lit(SMOOTHING) * p0) / (n + F.lit(SMOOTHING))
        out = out.withColumn(f"{key}_rate", F.log(rate / (F.lit(1.0) - rate)))
        out = out.withColumn(f"{key}_seen", F.log1p(n.cast("double")))
    return (out.withColumn("qty", F.log1p(F.greatest(F.col("dlv_qty"), F.lit(0)).cast("double")))
            .withColumn("is_zlfs", (F.col("dlv_type") == "ZLFS").cast("double")))


# Days of labelled lines the model is fitted on, just before the test week.
FIT_DAYS = 7

MODEL_FEATURES = ["material_rate", "material_seen", "ship_to_rate", "ship_to_seen", "qty", "is_zlfs"]


def fit_failure_model(rows: DataFrame) -> LogisticRegressionModel:
    """Logistic regression of ``label`` on the vector ``_x``.

    The model is saved and loaded again: a freshly fitted one holds a training summary,
    and with it the session, which cannot be sent to tasks once a query was observed.
    """
    path = work_folder(rows.sparkSession, "failure_model")
    lr = LogisticRegression(featuresCol="_x", labelCol="_y", regParam=0.001, maxIter=100)
    lr.fit(rows.withColumn("_y", F.col("label").cast("double"))).save(path)
    return LogisticRegressionModel.load(path)


def line_failure_classifier(spark: SparkSession, tables_dir: str, fit_days: int = FIT_DAYS) -> DataFrame:
    """Probability that each line of the last seven days is not fully despatched.

    Failure rates of the material and the store are learned from earlier days
    only: the model is fitted on the last ``fit_days`` of the training period with
    rates from the days before them, then scores the test week with rates from
    the whole training period. A short history leaves fewer days to fit on; one
    without any day before the test week is an error.
    """
    days = _last_days(spark, tables_dir, fit_days + TEST_DAYS)
    if len(days) <= TEST_DAYS:
        raise ValueError(f"the history must hold more than {TEST_DAYS} days")
    fit_start, test_start = F.lit(days[0]).cast("date"), F.lit(days[-TEST_DAYS]).cast("date")
    ensure_checkpoint_dir(spark)
    lines = labelled_lines(spark, tables_dir).checkpoint()
    train = lines.where(F.col("snapshot_day") < test_start)
    fit_rows = _encode(train.where(F.col("snapshot_day") >= fit_start),
                       train.where(F.col("snapshot_day") < fit_start))
    assembler = VectorAssembler(inputCols=MODEL_FEATURES, outputCol="_x")
    model = fit_failure_model(assembler.transform(fit_rows))
    test = _encode(lines.where(F.col("snapshot_day") >= test_start), train)
    scored = model.transform(assembler.transform(test))
    return scored.select("snapshot_day", "delivery", "item_no",
                         vector_to_array("probability")[1].alias("p_fail"), F.col("label").cast("boolean"))
