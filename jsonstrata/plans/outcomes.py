"""A learned forecast of who wins a battle, from what was known when it was fought.

Logistic regression on the differences between both sides.  Spark sums the gradient over
all training battles in every step, so only the weights pass through the driver.
The strength of regularisation is chosen on battles after the training period, and later
ones still are left for testing.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jsonstrata.plans.gold import BATTLE_STATS

PENALTIES = (0.0, 0.001, 0.01, 0.1)
# Advantages can be 0, so a little is added before logarithms are taken.
SMALL = 0.05


def _log_ratio(first: Column, second: Column, added: float = 1.0) -> Column:
    """0 where either side is unknown: the comparison then favours nobody."""
    return F.coalesce(F.log((first + added) / (second + added)), F.lit(0.0))


def _pressure(side: str, other: str) -> Column:
    """Share of the other side's health that the better kind of attack takes away, up to a constant."""
    stat = lambda s, name: F.col(f"{s}_{name}").cast("double") + 1
    attack = F.greatest(stat(side, "attack") / stat(other, "defense"), stat(side, "special_attack") / stat(other, "special_defense"))
    return attack * (F.col(f"{side}_advantage") + SMALL) / stat(other, "hp")


def comparisons() -> dict[str, Column]:
    """What sets the first side apart from the second; each changes its sign when the sides are swapped."""
    return {
        **{column: _log_ratio(F.col(f"first_{column}"), F.col(f"second_{column}")) for column in BATTLE_STATS.values()},
        "advantage": _log_ratio(F.col("first_advantage"), F.col("second_advantage"), SMALL),
        "pressure": _log_ratio(_pressure("first", "second"), _pressure("second", "first"), 0.0),
        "faster": F.coalesce(F.signum(F.col("first_speed") - F.col("second_speed")), F.lit(0.0)),
    }


def compared(features: DataFrame) -> DataFrame:
    """Battles with a vector of comparisons and the outcome as a number."""
    rows = features.select("battle_id", "fought_at", "split", "first_won", *[c.alias(f"_{name}") for name, c in comparisons().items()])
    rows = rows.withColumn("label", F.col("first_won").cast("double"))
    names = [f"_{name}" for name in comparisons()]
    return VectorAssembler(inputCols=names, outputCol="comparison").transform(rows).drop(*names)


def forecast(model: LogisticRegressionModel, battles: DataFrame) -> DataFrame:
    """Add ``first_win_probability`` to compared battles."""
    return model.transform(battles).withColumn("first_win_probability", vector_to_array("probability")[1])


def log_loss(forecasts: DataFrame) -> float:
    """Mean surprise at the outcomes; less is better.  Infinite without any battle."""
    p = F.greatest(F.least("first_win_probability", F.lit(1 - 1e-9)), F.lit(1e-9))
    surprise = -F.log(F.when(F.col("first_won"), p).otherwise(1 - p))
    loss = forecasts.agg(F.avg(surprise)).first()[0]
    return float("inf") if loss is None else loss


def fit_outcome_model(battles: DataFrame) -> LogisticRegressionModel:
    """Fit on the training battles under each penalty; the one that forecasts validation battles best is kept."""
    # Neither side is favoured by being named first, so there is no intercept.
    learner = LogisticRegression(featuresCol="comparison", labelCol="label", fitIntercept=False, maxIter=50)
    train, validation = battles.where("split = 'train'"), battles.where("split = 'validation'")
    models = [learner.copy({learner.regParam: penalty}).fit(train) for penalty in PENALTIES]
    return min(models, key=lambda model: log_loss(forecast(model, validation)))


def battle_outcomes(features: DataFrame) -> DataFrame:
    """Every decided battle with the learned probability that the first creature wins."""
    battles = compared(features).checkpoint()
    columns = ("battle_id", "fought_at", "split", "first_won")
    if battles.where("split = 'train'").isEmpty():  # nothing to learn from: either side may win
        return battles.select(*columns, F.lit(0.5).alias("first_win_probability"))
    return forecast(fit_outcome_model(battles), battles).select(*columns, "first_win_probability")
