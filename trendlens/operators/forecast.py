"""Daily demand for phrases, forecast from the days before."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEK = 7


def forecast_users(daily: DataFrame, day: date, training_days: int = 4) -> DataFrame:
    """Expected users of each n-gram on ``day``, from rows (day, ngram, users) of the days before it.

    A linear model of the day before, the mean of the last three days, the mean of the last week and the same weekday
    learns from the last ``training_days`` days, each seen from the week before it. An n-gram without a row on a day had no
    users then. With nothing to learn from, the forecast is the mean of the last week.
    """
    ago = F.date_diff(F.lit(day), "day")
    history = F.array(*[F.coalesce(F.sum(F.when(ago == n, F.col("users"))), F.lit(0)).cast("double") for n in range(1, WEEK + training_days + 1)])
    known = daily.where(F.col("day") < F.lit(day)).groupBy("ngram").agg(history.alias("users")).checkpoint()

    def seen_from(days_ago: int) -> DataFrame:
        week = [F.col("users")[days_ago + n] for n in range(WEEK)]
        return known.select(
            "ngram",
            (F.col("users")[days_ago - 1] if days_ago else F.lit(None).cast("double")).alias("label"),
            week[0].alias("yesterday"),
            (sum(week[:3], F.lit(0.0)) / 3).alias("three_days"),
            (sum(week, F.lit(0.0)) / WEEK).alias("week"),
            week[-1].alias("weekday"),
        )

    inputs = VectorAssembler(inputCols=["yesterday", "three_days", "week", "weekday"], outputCol="features")
    seen = seen_from(1)
    for days_ago in range(2, training_days + 1):
        seen = seen.unionByName(seen_from(days_ago))
    seen = seen.where(F.col("week") > 0)
    coming = seen_from(0)
    if seen.isEmpty():
        return coming.select("ngram", F.col("week").alias("forecast"))
    model = LinearRegression(regParam=0.01, elasticNetParam=0.0).fit(inputs.transform(seen))
    return model.transform(inputs.transform(coming)).select("ngram", F.greatest("prediction", F.lit(0.0)).alias("forecast"))
