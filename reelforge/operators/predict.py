"""Rating prediction from user and film tendencies (a regularised bias model).

prediction = global mean + film bias + user bias, where each bias is the
shrunk mean residual of that film's (user's) ratings.  Every step is a
grouped aggregate, so training scales with the ratings and shuffles only
per-film and per-user sums; a film or user holding a large share of the rows
is reduced by partial aggregation before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.sources.sinks import work_root


@dataclass
class BiasModel:
    mean: float
    film_bias: DataFrame  # movieId, b_film
    user_bias: DataFrame  # userId, b_user
    low: float
    high: float

    def predict(self, df: DataFrame, out: str = "prediction", known_only: bool = False) -> DataFrame:
        """Add a prediction clipped to the rating range.

        Unknown films or users get bias 0, or, with ``known_only``, their rows
        are left out (only rows whose film and user were both trained on).
        """
        how = "inner" if known_only else "left"
        joined = with_bias(with_bias(df, self.film_bias, "movieId", how), self.user_bias, "userId", how)
        raw = F.lit(self.mean) + F.coalesce(F.col("b_film"), F.lit(0.0)) + F.coalesce(F.col("b_user"), F.lit(0.0))
        return joined.withColumn(out, F.least(F.greatest(raw, F.lit(self.low)), F.lit(self.high))).drop("b_film", "b_user")


def with_bias(ratings: DataFrame, biases: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Ratings with the columns that ``biases`` has for each ``key``.

    A hash join looks each rating up as it passes.  A sort-merge join would hold
    all ratings of a very popular film in one task's memory to sort them.
    """
    return ratings.join(biases.hint("shuffle_hash"), key, how)


def fit_bias_model(
    train: DataFrame,
    film_shrinkage: float = 10.0,
    user_shrinkage: float = 10.0,
    rounds: int = 1,
    low: float = 0.5,
    high: float = 5.0,
) -> BiasModel:
    """Fit film and user biases by alternating shrunk means of residuals.

    Each round re-estimates film biases given user biases and then user
    biases given film biases; further rounds change the estimates little, so
    one round is the default (each round shuffles the training ratings twice).
    The bias tables are checkpointed so that later rounds and the prediction
    do not recompute the whole lineage.
    """
    work_root(train.sparkSession)
    mean = float(train.agg(F.avg("rating")).collect()[0][0] or 0.0)  # no ratings, no biases: nothing is predicted
    user_bias = train.select("userId").limit(0).withColumn("b_user", F.lit(0.0))
    film_bias = None
    for _ in range(rounds):
        with_user = with_bias(train, user_bias, "userId")
        resid = F.col("rating") - F.lit(mean) - F.coalesce(F.col("b_user"), F.lit(0.0))
        film_bias = with_user.groupBy("movieId").agg(
            (F.sum(resid) / (F.count(F.lit(1)) + F.lit(film_shrinkage))).alias("b_film")
        ).checkpoint()
        with_film = with_bias(train, film_bias, "movieId")
        resid = F.col("rating") - F.lit(mean) - F.coalesce(F.col("b_film"), F.lit(0.0))
        user_bias = with_film.groupBy("userId").agg(
            (F.sum(resid) / (F.count(F.lit(1)) + F.lit(user_shrinkage))).alias("b_user")
        ).checkpoint()
    return BiasModel(mean, film_bias, user_bias, low, high)


def rmse(df: DataFrame, label: str, prediction: str) -> float:
    return float(df.agg(F.sqrt(F.avg((F.col(label) - F.col(prediction)) ** 2))).collect()[0][0])
