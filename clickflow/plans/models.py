"""Per-brand purchase models: features, a reproducible split, fitting, scoring.

Features are counted by one aggregation over job C's silver (one row per brand,
so the model input is as large as the brand list, not the click log). Fitting
uses MLlib: the linear model is the exact least-squares solution (normal
equations, no regularisation) whose Gram matrix Spark sums across partitions;
tree and forest are MLlib's distributed regressors with fixed seeds. Every fit
is saved and recorded in a runs table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators.metrics import count_type

FEATURES = ["views", "cart_adds"]
LABEL = "purchases"
SEED = 42
TEST_SHARE = 0.2
# Hash prefixes below this value (0x3333 of 0xffff, a fifth) go to the test set.
TEST_HASH_LIMIT = 0x3333
# Folds of cross-validation, a fifth of the hash range each.
FOLDS = 5
MODEL_TYPES = ("linear", "decision_tree", "random_forest")
# Partitions that brands are fitted in.
FIT_PARTITIONS = 8

RUN_SCHEMA = "run_name string, model_type string, test_size double, r2_score double, model_path string, recorded_at timestamp"


class ModelInputError(ValueError):
    """The model input cannot support a fit (no rows, too few rows, collinear features)."""


def brand_features(silver: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Per brand (NULL a group): views, cart additions and purchases.

    ``source``, rows that silver has if and only if it has any, spares building
    silver just to see that it isn't empty.
    """
    if (silver if source is None else source).isEmpty():
        raise ModelInputError("the silver table is empty: no brand features to build")
    return silver.groupBy("brand").agg(
        count_type("view").alias("views"),
        count_type("cart").alias("cart_adds"),
        count_type("purchase").alias("purchases"),
    )


def _hash_prefix(key: Column | str, seed: int) -> Column:
    """A number up to 0xffff from the MD5 of ``'<seed>:<key>'``: the same on every run and partitioning."""
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(k.cast("string"), F.lit("<null>")))
    return F.conv(F.substring(F.md5(text), 1, 4), 16, 10).cast("int")


def split_label(key: Column | str = "brand", seed: int = SEED) -> Column:
    """'test' for about a fifth of the keys, chosen by their hash, else 'train'."""
    return F.when(_hash_prefix(key, seed) < F.lit(TEST_HASH_LIMIT), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(features: DataFrame, seed: int = SEED) -> DataFrame:
    return features.withColumn("split", split_label("brand", seed))


def _vectors(df: DataFrame) -> DataFrame:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="error")
    return assembler.transform(df.withColumn("label", F.col(LABEL).cast("double")))


def check_fit_input(train: DataFrame) -> int:
    """Rows of ``train``; raise when under 3 rows or when the features are collinear."""
    s = train.agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop("views").alias("vv"),
        F.var_pop("cart_adds").alias("cc"),
        F.covar_pop("views", "cart_adds").alias("vc"),
    ).first()
    n = int(s["n"])
    if n < 3:
        raise ModelInputError(f"{n} training rows; least squares on two features needs at least 3")
    vv, cc, vc = float(s["vv"]), float(s["cc"]), float(s["vc"])
    if vv <= 0 or cc <= 0 or vv * cc - vc * vc <= 1e-12 * vv * cc:
        raise ModelInputError("views and cart_adds are collinear on the training rows")
    return n


def r2_score(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> float | None:
    """1 - SS_res / SS_tot over ``scored``; None with under 2 rows or a constant label."""
    s = (
        scored.select(
            F.pow(F.col(label) - F.col(prediction), 2).alias("res"),
            F.col(label).alias("y"),
        )
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("res").alias("ss_res"),
            F.sum("y").alias("sy"),
            F.sum(F.col("y") * F.col("y")).alias("syy"),
        )
        .first()
    )
    n = int(s["n"])
    if n < 2:
        return None
    ss_tot = float(s["syy"]) - float(s["sy"]) ** 2 / n
    if ss_tot <= 1e-12 * max(1.0, float(s["syy"])):
        return None
    return 1.0 - float(s["ss_res"]) / ss_tot


def record_run(spark: SparkSession, runs_path: str, run_name: str, model_type: str, r2: float | None, model_path: str) -> None:
    """Append one run record to the runs table at ``runs_path``."""
    row = [(run_name, model_type, TEST_SHARE, r2, model_path, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
    spark.createDataFrame(row, RUN_SCHEMA).coalesce(1).write.mode("append").parquet(runs_path)


def _estimator(model_type: str):
    if model_type == "linear":
        return LinearRegression(solver="normal", regParam=0.0, elasticNetParam=0.0, fitIntercept=True)
    if model_type == "decision_tree":
        return DecisionTreeRegressor(maxDepth=5, seed=SEED)
    if model_type == "random_forest":
        # Unlimited-depth trees that consider both features at every split, as a
        # bagged forest of full regression trees; 30 is MLlib's deepest tree.
        return RandomForestRegressor(
            numTrees=100, maxDepth=30, featureSubsetStrategy="all", seed=SEED, maxMemoryInMB=1024, cacheNodeIds=True
        )
    raise ValueError(f"unknown model type {model_type!r}")


def fit(split: DataFrame, model_type: str, root: str):
    """Fit ``model_type`` on the train rows, save it under ``root``; return (model, path, r2, train, test)."""
    spark = split.sparkSession
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    n_train = check_fit_input(train) if model_type == "linear" else train.count()
    model = _estimator(model_type).fit(_vectors(train))
    path = f"{root}/models/{model_type}"
    model.write().overwrite().save(path)
    r2 = r2_score(model.transform(_vectors(test)))
    record_run(spark, f"{root}/runs", f"{model_type}_model", model_type, r2, path)
    return model, path, r2, n_train, test.count()


def store_split(split: DataFrame, root: str) -> DataFrame:
    """Write the split (one row per brand) under ``root`` and read it back.

    Every fit makes several passes over its input; reading the small stored
    table instead of recomputing it from the click log each time also cuts the
    lineage, so a lost executor recomputes nothing upstream.
    """
    path = f"{root}/split"
    split.write.mode("overwrite").parquet(path)
    return split.sparkSession.read.parquet(path)


def linear_regression(split: DataFrame, root: str) -> DataFrame:
    """One row: intercept, both coefficients, test R-squared and the row counts."""
    model, _, r2, n_train, n_test = fit(store_split(split, root), "linear", root)
    coef = model.coefficients.toArray().tolist()
    return split.sparkSession.createDataFrame(
        [(float(model.intercept), coef[0], coef[1], r2, n_train, n_test)],
        "intercept double, coef_views double, coef_cart_adds double, r2 double, train_rows bigint, test_rows bigint",
    )


def compare_models(split: DataFrame, root: str, model_types=MODEL_TYPES) -> DataFrame:
    """One run row per model type, all on the same split."""
    split = store_split(split, root)
    rows = [(f"{m}_model", m, TEST_SHARE, fit(split, m, root)[2]) for m in model_types]
    return split.sparkSession.createDataFrame(
        rows, "run_name string, model_type string, test_size double, r2_score double"
    )


def fold_number(key: Column | str = "brand", seed: int = SEED) -> Column:
    """Fold 0 to 4 of a key by its hash; fold 0 is the test set of :func:`split_label`."""
    return F.least(F.floor(_hash_prefix(key, seed) / TEST_HASH_LIMIT), F.lit(FOLDS - 1)).cast("int")


def cross_validate(features: DataFrame, root: str, model_types=MODEL_TYPES) -> DataFrame:
    """Mean and spread of each model's test R-squared over five folds.

    Each model is fitted once a fold, on the brands of the other folds, and scored
    on the fold's own. Every score is recorded under ``root``. Folds without a
    score (fewer than two brands, or equal purchases) are left out of the mean.
    """
    spark = features.sparkSession
    path = f"{root}/folds"
    features.withColumn("fold", fold_number()).write.mode("overwrite").parquet(path)
    # Forests draw their samples partition by partition, so brands always lie in the same order there.
    brands = spark.read.parquet(path).repartition(FIT_PARTITIONS, "brand").sortWithinPartitions("brand")
    scores = []
    for fold in range(FOLDS):
        train, test = brands.where(F.col("fold") != fold), brands.where(F.col("fold") == fold)
        for model_type in model_types:
            if model_type == "linear":
                check_fit_input(train)
            model = _estimator(model_type).fit(_vectors(train))
            scores.append((model_type, fold, r2_score(model.transform(_vectors(test)))))
    recorded = f"{root}/fold_scores"
    spark.createDataFrame(scores, "model_type string, fold int, r2_score double").coalesce(1).write.mode("overwrite").parquet(recorded)
    return spark.read.parquet(recorded).groupBy("model_type").agg(
        F.count("r2_score").cast("int").alias("folds"), F.avg("r2_score").alias("mean_r2"), F.stddev_samp("r2_score").alias("sd_r2")
    )


def score_with_saved(features: DataFrame, model_path: str) -> DataFrame:
    """Reload the saved linear model and predict purchases for every feature row."""
    model = LinearRegressionModel.load(model_path)
    return model.transform(_vectors(features)).select(*["brand", *FEATURES], "prediction")
