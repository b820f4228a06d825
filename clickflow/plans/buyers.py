"""Which of a month's users will buy in the month after.

The model learns from users whose following month is known. Their behaviour is
described by a few small whole numbers, and users that look alike are learned from
as one weighted row. So however many users there are, the model is fitted on a
table of bounded size in one fixed order, and gives the same scores every time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.columns import utc_date
from clickflow.operators.metrics import count_type
from clickflow.plans.models import ModelInputError

#: What is known of a user: how often they did what, on how many days, and how recently.
FEATURES = ["views", "carts", "purchases", "days", "weeks_since"]
#: Keeps the weights of features that go together from drifting apart.
REGULARISATION = 0.001


def _month_after(month: dt.date) -> dt.date:
    return (month.replace(day=1) + dt.timedelta(days=31)).replace(day=1)


def _in_month(events: DataFrame, month: dt.date) -> DataFrame:
    """Events of users in the calendar month of ``month``; compared as times, so that the scan can skip others."""
    start, end = (F.lit(dt.datetime.combine(d, dt.time(), dt.timezone.utc)) for d in (month.replace(day=1), _month_after(month)))
    return events.where(F.col("user_id").isNotNull() & (F.col("event_time") >= start) & (F.col("event_time") < end))


def _magnitude(count: str) -> Column:
    """0, 1, 2 to 3, 4 to 7 and so on as 0, 1, 2, 3: the binary digits of a count, so 63 at most."""
    return F.when(F.col(count) > 0, F.length(F.bin(count))).otherwise(0).alias(count)


def behaviour(events: DataFrame, month: dt.date) -> DataFrame:
    """One row per user with an event in the month: the :data:`FEATURES`."""
    kinds = {"views": "view", "carts": "cart", "purchases": "purchase"}
    by_day = _in_month(events, month).groupBy("user_id", utc_date("event_time").alias("date")).agg(
        *[count_type(kind).alias(name) for name, kind in kinds.items()]
    )
    users = by_day.groupBy("user_id").agg(*[F.sum(name).alias(name) for name in kinds], F.count("*").alias("days"), F.max("date").alias("last"))
    weeks = F.floor(F.datediff(F.lit(_month_after(month)), "last") / 7).cast("int")
    return users.select("user_id", *[_magnitude(name) for name in [*kinds, "days"]], weeks.alias("weeks_since"))


def _vectors(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def fit(events: DataFrame, month: dt.date, path: str) -> None:
    """Learn from the month's users whether they buy in the month after, and save the model at ``path``."""
    buyers = _in_month(events, _month_after(month)).where("event_type = 'purchase'").select("user_id").distinct()
    users = behaviour(events, month).join(buyers.withColumn("buys", F.lit(1.0)), "user_id", "left").fillna(0.0, ["buys"])
    alike = users.groupBy(*FEATURES, "buys").agg(F.count("*").cast("double").alias("users"))
    alike.write.parquet(f"{path}/learned_from")
    learned_from = events.sparkSession.read.parquet(f"{path}/learned_from").coalesce(1).sortWithinPartitions(*FEATURES, "buys")
    if learned_from.select("buys").distinct().count() < 2:
        raise ModelInputError(f"of the users of {month:%Y-%m}, all or none bought in the month after: nothing to learn")
    model = LogisticRegression(labelCol="buys", weightCol="users", regParam=REGULARISATION).fit(_vectors(learned_from))
    model.write().save(f"{path}/model")


def score(events: DataFrame, month: dt.date, path: str) -> DataFrame:
    """For each of the month's users the probability that they buy in the month after, by the model at ``path``."""
    scored = LogisticRegressionModel.load(f"{path}/model").transform(_vectors(behaviour(events, month)))
    return scored.select("user_id", vector_to_array("probability")[1].alias("score"))
