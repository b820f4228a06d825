"""Brand models against a NumPy least-squares fit; the sentiment classifier on held-out reviews."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from clickflow import jobs
from clickflow.plans import models, sentiment
from clickflow.session import new_work_dir
from clickflow.sources.tables import read_reviews


def _arrays(df):
    rows = df.select("views", "cart_adds", "purchases").collect()
    x = np.array([[1.0, r["views"], r["cart_adds"]] for r in rows])
    y = np.array([float(r["purchases"]) for r in rows])
    return x, y


@pytest.fixture(scope="module")
def split(spark, medium_dir):
    return jobs.brand_train_test_split(spark, medium_dir).cache()


def test_linear_fit_matches_least_squares(spark, split):
    root = new_work_dir(spark, "test_models")
    got = models.linear_regression(split, root).first()
    x, y = _arrays(split.where("split = 'train'"))
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert np.allclose([got["intercept"], got["coef_views"], got["coef_cart_adds"]], beta, rtol=1e-6, atol=1e-6)
    xt, yt = _arrays(split.where("split = 'test'"))
    resid = yt - xt @ beta
    r2 = 1 - (resid @ resid) / ((yt - yt.mean()) @ (yt - yt.mean()))
    assert got["r2"] == pytest.approx(r2, rel=1e-6)
    assert got["train_rows"] + got["test_rows"] == split.count()
    runs = spark.read.parquet(f"{root}/runs").collect()
    assert [(r["model_type"], r["test_size"]) for r in runs] == [("linear", 0.2)]


def test_saved_model_reloads_with_equal_predictions(spark, split):
    root = new_work_dir(spark, "test_models")
    model, path, *_ = models.fit(split, "linear", root)
    scored = {r["brand"]: r["prediction"] for r in models.score_with_saved(split.drop("split"), path).collect()}
    for r in split.collect():
        want = model.intercept + model.coefficients[0] * r["views"] + model.coefficients[1] * r["cart_adds"]
        assert scored[r["brand"]] == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_split_is_a_fifth_and_stable(spark, split):
    shares = split.groupBy("split").count().collect()
    counts = {r["split"]: r["count"] for r in shares}
    assert 0.1 < counts["test"] / sum(counts.values()) < 0.3
    repartitioned = models.train_test_split(split.drop("split").repartition(3))
    assert sorted(repartitioned.collect(), key=repr) == sorted(split.collect(), key=repr)


def test_cross_validation_scores_every_fold(spark, split):
    features = split.drop("split")
    root = new_work_dir(spark, "test_folds")
    got = {r["model_type"]: r for r in models.cross_validate(features, root, ("linear", "decision_tree")).collect()}
    folds = {k: _arrays(features.where(models.fold_number() == k)) for k in range(5)}
    assert sum(len(y) for _, y in folds.values()) == features.count()
    assert folds[0][1].sum() == _arrays(split.where("split = 'test'"))[1].sum()
    scores = []
    for k, (x, y) in folds.items():
        beta, *_ = np.linalg.lstsq(*(np.concatenate([folds[j][side] for j in folds if j != k]) for side in (0, 1)), rcond=None)
        scores.append(1 - ((y - x @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum())
    assert (got["linear"]["folds"], got["linear"]["mean_r2"], got["linear"]["sd_r2"]) == pytest.approx((5, np.mean(scores), np.std(scores, ddof=1)), rel=1e-6)
    recorded = spark.read.parquet(f"{root}/fold_scores").where("model_type = 'linear'").orderBy("fold").collect()
    assert [r["r2_score"] for r in recorded] == pytest.approx(scores, rel=1e-6)


def test_cross_validation_ignores_the_order_of_rows(spark, split):
    features = split.drop("split")
    runs = [models.cross_validate(f, new_work_dir(spark, "test_folds"), ("random_forest",)).first() for f in (features, features.repartition(3).orderBy("views"))]
    assert runs[0]["folds"] == 5 and runs[0][2:] == pytest.approx(runs[1][2:], rel=1e-9)


def test_fit_refuses_too_few_rows_and_collinear_features(spark):
    few = spark.createDataFrame([("a", 1, 2, 1, "train"), ("b", 2, 3, 1, "train")], "brand string, views long, cart_adds long, purchases long, split string")
    with pytest.raises(models.ModelInputError):
        models.fit(few, "linear", new_work_dir(spark, "test_models"))
    line = spark.createDataFrame(
        [(str(i), i, 2 * i, i, "train") for i in range(1, 6)],
        "brand string, views long, cart_adds long, purchases long, split string",
    )
    with pytest.raises(models.ModelInputError):
        models.fit(line, "linear", new_work_dir(spark, "test_models"))


def test_empty_silver_is_refused(spark, small_dir):
    with pytest.raises(models.ModelInputError):
        models.brand_features(jobs.product_silver_of(spark, small_dir).where(F.lit(False)))


def test_comparison_has_three_seeded_runs(spark, split):
    first = {r["model_type"]: r["r2_score"] for r in models.compare_models(split, new_work_dir(spark, "m")).collect()}
    second = {r["model_type"]: r["r2_score"] for r in models.compare_models(split, new_work_dir(spark, "m")).collect()}
    assert set(first) == {"linear", "decision_tree", "random_forest"}
    assert first == pytest.approx(second)


def test_sentiment_beats_majority_and_labels_consistently(spark, medium_dir):
    reviews = read_reviews(spark, medium_dir)
    root = new_work_dir(spark, "test_sentiment")
    report, path = sentiment.train(reviews, root)
    r = report.first()
    assert r["accuracy"] >= 0.85 and r["accuracy"] > r["majority_rate"]
    # Made-up reviews: the same words with other case, spacing and HTML remains, and blank texts.
    extra = spark.createDataFrame(
        [
            (-1, "excellent product, love it &amp; works perfect"),
            (-2, "  EXCELLENT product, love   it & works perfect <br/>\n"),
            (-3, "   "),
            (-4, None),
            (-5, ""),
        ],
        "review_id long, review_text string",
    )
    labels = {x["review_id"]: (x["label"], x["score"]) for x in sentiment.score(extra, path).collect()}
    assert labels[-1] == labels[-2]
    assert labels[-3] == labels[-4] == labels[-5] == (None, None)
    scored = sentiment.score(reviews, path)
    assert scored.count() == reviews.count()
    assert scored.where("(label = 'positive') != (score >= 0.5)").count() == 0
    measured = sentiment.accuracy(reviews, scored).first()
    both = reviews.join(scored, "review_id").where("sentiment IS NOT NULL AND label IS NOT NULL")
    assert measured["labelled"] == both.count()
    assert measured["correct"] == both.where("sentiment = label").count()


@pytest.fixture
def made_up_reviews(spark, tmp_path):
    """A folder of tables with made-up reviews, in a session that has counted rows while it wrote them."""
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    good = F.col("id") % 2 == 0
    reviews = spark.range(40).select(
        F.col("id").alias("review_id"), F.lit(1).alias("product_id"), F.lit(1).alias("user_id"), F.lit("2024-10-01").cast("timestamp").alias("review_time"),
        F.lit(3).alias("rating"), F.when(good, "works great").otherwise("broke soon").alias("review_text"), F.when(good, "positive").otherwise("negative").alias("sentiment"),
    )
    reviews.write.parquet(str(tmp_path / "product_reviews.parquet"))
    return str(tmp_path)


def test_sentiment_training_after_rows_were_counted(spark, made_up_reviews):
    assert jobs.review_sentiment_training(spark, made_up_reviews).collect() == [(32, 8, 1.0, 0.5)]


def test_sentiment_scoring_after_rows_were_counted(spark, made_up_reviews):
    labels = {r["review_id"]: r["label"] for r in jobs.review_sentiment_scoring(spark, made_up_reviews).collect()}
    assert labels == {k: "negative" if k % 2 else "positive" for k in range(40)}


def test_sentiment_accuracy_after_rows_were_counted(spark, made_up_reviews):
    assert jobs.sentiment_accuracy(spark, made_up_reviews).collect() == [(40, 40, 1.0)]
