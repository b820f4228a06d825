"""Review sentiment: train a text classifier, label reviews in bulk, measure accuracy.

The text is normalised with built-in string functions (HTML entities decoded,
tags removed, lower case, white space collapsed), so case, surrounding space and
HTML remains never decide a label and equal texts always get equal labels. The
classifier is an MLlib pipeline: tokens, hashed term frequencies (a fixed-size
vector, no vocabulary collected to the driver), IDF weights and logistic
regression. Scoring is ``transform`` over all reviews, a map-only job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

POSITIVE = "positive"
NEGATIVE = "negative"
# Held-out reviews: review_id divisible by this.
HOLDOUT_MODULUS = 5
HASH_FEATURES = 1 << 18

RUN_SCHEMA = "model_type string, train_rows bigint, test_rows bigint, accuracy double, model_path string, recorded_at timestamp"


def clean_text(text: Column | str = "review_text") -> Column:
    """Lower-case words of a review with HTML remains removed; NULL for missing or blank text."""
    c = F.col(text) if isinstance(text, str) else text
    decoded = F.regexp_replace(F.regexp_replace(c, "(?i)&amp;", "&"), "(?i)&(nbsp|lt|gt|quot|#39);", " ")
    no_tags = F.regexp_replace(decoded, "<[^>]*>", " ")
    spaced = F.trim(F.regexp_replace(F.lower(no_tags), "\\s+", " "))
    return F.when(spaced == "", F.lit(None)).otherwise(spaced)


def labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with a hand label and non-blank text, plus ``clean``, ``label`` (1 positive) and ``holdout``."""
    return (
        reviews.withColumn("clean", clean_text("review_text"))
        .where(F.col("sentiment").isNotNull() & F.col("clean").isNotNull())
        .withColumn("label", (F.col("sentiment") == POSITIVE).cast("double"))
        .withColumn("holdout", F.col("review_id") % HOLDOUT_MODULUS == 0)
    )


def _pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="clean", outputCol="tokens", pattern="[^\\p{L}\\p{N}']+"),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=HASH_FEATURES),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )


def positive_score(scored: DataFrame) -> Column:
    return vector_to_array(scored["probability"])[1]


def train(reviews: DataFrame, root: str) -> tuple[DataFrame, str]:
    """Fit on the non-held-out rows, save the model and record the run; return (report row, model path)."""
    spark = reviews.sparkSession
    rows = labelled_reviews(reviews)
    train_rows = rows.where(~F.col("holdout"))
    test_rows = rows.where(F.col("holdout"))
    path = f"{root}/models/sentiment"
    _pipeline().fit(train_rows).write().overwrite().save(path)
    # A freshly fitted model refers to its session, which can't always be sent to tasks; the saved one doesn't.
    model = PipelineModel.load(path)
    majority = train_rows.groupBy("label").count().orderBy(F.desc("count"), F.desc("label")).first()["label"]
    scored = model.transform(test_rows)
    scored = scored.withColumn("predicted", (positive_score(scored) >= 0.5).cast("double"))
    s = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("predicted") == F.col("label")).cast("long")).alias("correct"),
        F.sum((F.col("label") == F.lit(majority)).cast("long")).alias("majority"),
    ).first()
    n_test = int(s["n"])
    n_train = train_rows.count()
    accuracy = s["correct"] / n_test if n_test else None
    majority_rate = s["majority"] / n_test if n_test else None
    _record(spark, f"{root}/runs", n_train, n_test, accuracy, path)
    report = spark.createDataFrame(
        [(n_train, n_test, accuracy, majority_rate)],
        "train_rows bigint, test_rows bigint, accuracy double, majority_rate double",
    )
    return report, path


def _record(spark: SparkSession, runs_path: str, n_train: int, n_test: int, accuracy: float | None, path: str) -> None:
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = [("text_logistic_regression", n_train, n_test, accuracy, path, now)]
    spark.createDataFrame(row, RUN_SCHEMA).coalesce(1).write.mode("append").parquet(runs_path)


def score(reviews: DataFrame, model_path: str) -> DataFrame:
    """review_id, label and probability of positive for every review; NULL for missing text."""
    model = PipelineModel.load(model_path)
    prepared = reviews.select("review_id", clean_text("review_text").alias("clean"))
    scored = model.transform(prepared.where(F.col("clean").isNotNull()))
    texts = scored.select("review_id", positive_score(scored).alias("score"))
    blanks = prepared.where(F.col("clean").isNull()).select("review_id", F.lit(None).cast("double").alias("score"))
    both = texts.unionByName(blanks)
    label = F.when(F.col("score").isNull(), F.lit(None)).when(F.col("score") >= 0.5, F.lit(POSITIVE)).otherwise(
        F.lit(NEGATIVE)
    )
    return both.select("review_id", label.alias("label"), "score")


def accuracy(reviews: DataFrame, labels: DataFrame, runs_path: str | None = None) -> DataFrame:
    """Agreement of predicted labels with hand labels where both exist; optionally recorded."""
    joined = reviews.select("review_id", "sentiment").join(labels.select("review_id", "label"), "review_id")
    both = joined.where(F.col("sentiment").isNotNull() & F.col("label").isNotNull())
    out = both.agg(
        F.count(F.lit(1)).alias("labelled"),
        F.coalesce(F.sum((F.col("sentiment") == F.col("label")).cast("long")), F.lit(0)).alias("correct"),
    ).withColumn(
        "accuracy", F.when(F.col("labelled") == 0, F.lit(None)).otherwise(F.col("correct") / F.col("labelled"))
    )
    if runs_path is not None:
        row = out.first()
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        spark = reviews.sparkSession
        spark.createDataFrame(
            [("measured_accuracy", None, int(row["labelled"]), row["accuracy"], None, now)], RUN_SCHEMA
        ).coalesce(1).write.mode("append").parquet(runs_path)
    return out
