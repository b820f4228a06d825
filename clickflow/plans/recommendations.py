"""Product recommendations from what users viewed, put in the cart and bought.

Alternating least squares learns a few factors for every user and product from
all users' actions. Its cost grows with the number of (user, product) pairs, so
an account that has seen every product is one user among many.

Scoring every user against every product would grow with both. So users are put
into groups of like tastes, each group is offered the products that suit its centre
best, and a user's products are ranked among those.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How much an action says about a user's interest.
WEIGHTS = {"view": 1.0, "cart": 4.0, "purchase": 8.0}
#: Groups of users with like tastes, and products that are ranked for the users of a group.
GROUPS = 64
OFFERED = 500


def preferences(events: DataFrame) -> DataFrame:
    """``interest`` of each user in each product they acted on, and whether they ``bought`` it."""
    weight = F.lit(0.0)
    for kind, value in WEIGHTS.items():
        weight = F.when(F.col("event_type") == kind, F.lit(value)).otherwise(weight)
    found = events.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()).groupBy("user_id", "product_id").agg(
        F.log1p(F.sum(weight)).alias("interest"), F.max((F.col("event_type") == "purchase").cast("int")).alias("bought")
    )
    return found.where("interest > 0")


def _group_offers(model: ALSModel) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The direction of each group's taste, and ids and factors of the products that suit it best.

    At most ``GROUPS`` times ``OFFERED`` products, however many there are.
    """
    tastes = Normalizer(inputCol="raw", outputCol="features").transform(model.userFactors.select(array_to_vector("features").alias("raw")))
    centres = np.array(KMeans(k=GROUPS, seed=7, maxIter=10).fit(tastes).clusterCenters())
    centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)

    def suited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = np.stack(batch["features"]) @ centres.T
            best = np.argsort(-scores, axis=0)[:OFFERED]
            group = np.tile(np.arange(len(centres)), len(best))
            yield batch.iloc[best.ravel()].assign(group=group, score=scores[best.ravel(), group])

    found = model.itemFactors.mapInPandas(suited, "id int, features array<float>, group int, score double")
    place = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("score"), "id"))
    rows = found.withColumn("place", place).where(F.col("place") <= OFFERED).toPandas()
    return centres, [(own["id"].to_numpy(), np.stack(own["features"])) for _, own in rows.groupby("group")]


def ranked_offers(model: ALSModel, users: DataFrame) -> DataFrame:
    """The ``wanted`` best products for each of ``users`` among those offered to their group: ``user_id``, ``product_id``, ``score``."""
    offers = users.sparkSession.sparkContext.broadcast(_group_offers(model))

    def ranked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centres, products = offers.value
        for batch in batches:
            if batch.empty:
                continue
            tastes = np.stack(batch["features"])
            groups = np.argmax(tastes @ centres.T, axis=1)
            for group in np.unique(groups):
                own, (ids, factors) = groups == group, products[group]
                scores = tastes[own] @ factors.T
                best = np.argsort(-scores, axis=1)
                user, place = np.nonzero(np.arange(len(ids)) < batch["wanted"].to_numpy()[own, None])
                at = best[user, place]
                yield pd.DataFrame({"user_id": batch["user_id"].to_numpy()[own][user], "product_id": ids[at], "score": scores[user, at]})

    tastes = model.userFactors.withColumnRenamed("id", "user_id")
    return users.join(tastes, "user_id").select("user_id", "wanted", "features").mapInPandas(ranked, "user_id long, product_id long, score double")


def recommend(events: DataFrame, root: str, k: int = 10, *, factors: int = 16, rounds: int = 8) -> DataFrame:
    """The ``k`` best products for each user among those they haven't bought: ``user_id``, ``rank``, ``product_id``, ``score``.

    A user's products are ranked with those they have bought, so as many more are
    asked for. The few users who have bought nearly as many as a group is offered are
    scored against all products, in tiers by what they bought, each up to eight times
    the last. Ids must fit in 32 bits; the model refuses others. A user who has bought
    all but a few products gets fewer than ``k``.
    """
    spark = events.sparkSession
    preferences(events).write.parquet(f"{root}/preferences")
    known = spark.read.parquet(f"{root}/preferences")
    if known.isEmpty():
        return spark.createDataFrame([], "user_id long, rank int, product_id long, score double")
    als = ALS(userCol="user_id", itemCol="product_id", ratingCol="interest", implicitPrefs=True, rank=factors, maxIter=rounds, seed=7)
    model = als.fit(known)
    users = known.groupBy("user_id").agg(F.sum("bought").alias("n"))
    most, low = users.agg(F.max("n")).first()[0], OFFERED - k
    offered = [ranked_offers(model, users.where(F.col("n") <= low).select("user_id", (F.col("n") + k).alias("wanted")))]
    while low < most:
        high = max(low, 1) * 8
        tier = users.where((F.col("n") > low) & (F.col("n") <= high)).select("user_id")
        found = model.recommendForUserSubset(tier, k + min(high, most)).select("user_id", F.explode("recommendations").alias("r"))
        offered.append(found.select(
            F.col("user_id").cast("long").alias("user_id"),
            F.col("r.product_id").cast("long").alias("product_id"),
            F.col("r.rating").cast("double").alias("score"),
        ))
        low = high
    bought = known.where("bought = 1").select("user_id", "product_id")
    fresh = functools.reduce(DataFrame.unionByName, offered).join(bought, ["user_id", "product_id"], "left_anti")
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    ranked = fresh.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("user_id", "rank", "product_id", "score")
