"""Rating against squared age: an elastic-net line fitted in one aggregation pass.

With one feature, standardized, L1 share 0.8 and regularization 0.3 (so an
L1 weight of 0.24 and an L2 weight of 0.06), the elastic-net optimum has a
closed form in the population moments:

    z = cov(x, y) / sx
    slope = sign(z) * max(|z| - 0.24, 0) / (sx * (1 + 0.06 / sy))
    intercept = mean(y) - slope * mean(x)

This is what ``pyspark.ml.regression.LinearRegression`` converges to with
those settings; computing it from moments needs one distributed
aggregation and no iterations. :func:`fit_with_mllib` fits the same model
through MLlib for comparison.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REG_PARAM = 0.3
ELASTIC_NET = 0.8
DAYS_PER_YEAR = 365
RETIRED_BELOW = 0.2
DEFAULT_AS_OF = dt.date(2018, 6, 30)


def age_squared(birth_date: Column, as_of: Column) -> Column:
    """((days from birth to ``as_of``) / 365) squared."""
    return F.pow(F.datediff(as_of, birth_date) / F.lit(DAYS_PER_YEAR), 2)


def _moments(training: DataFrame):
    return training.agg(
        F.count("*").alias("n"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.stddev_pop("x").alias("sx"),
        F.stddev_pop("y").alias("sy"),
        F.covar_pop("x", "y").alias("cxy"),
    ).first()


def fit_age_model(training: DataFrame, regularization: float = REG_PARAM, l1_share: float = ELASTIC_NET) -> tuple[float, float]:
    """(slope, intercept) of the elastic-net line through training rows (x, y).

    ``regularization`` weighs the penalty, of which ``l1_share`` is on the
    slope's size and the rest on its square.

    A degenerate input (no rows, or x or y constant) gives slope 0.
    """
    m = _moments(training)
    if not m["n"]:
        return 0.0, 0.0
    sx, sy, my, mx = m["sx"] or 0.0, m["sy"] or 0.0, m["my"], m["mx"]
    if sx == 0.0 or sy == 0.0:
        return 0.0, float(my)
    z = m["cxy"] / sx
    shrunk = (1.0 if z > 0 else -1.0 if z < 0 else 0.0) * max(abs(z) - regularization * l1_share, 0.0)
    slope = shrunk / (sx * (1.0 + regularization * (1.0 - l1_share) / sy))
    return slope, my - slope * mx


def age_rating_model(training: DataFrame) -> DataFrame:
    """Training rows (player_id, x, y) with fitted value, slope, intercept, rmse and r2."""
    slope, intercept = fit_age_model(training)
    fitted = F.lit(intercept) + F.lit(slope) * F.col("x")
    quality = training.agg(
        F.avg(F.pow(F.col("y") - fitted, 2)).alias("mse"), F.var_pop("y").alias("vy")
    ).first()
    mse, vy = quality["mse"], quality["vy"]
    rmse = float(mse) ** 0.5 if mse is not None else None
    r2 = (1.0 - mse / vy) if mse is not None and vy else None
    return training.select(
        "player_id",
        "x",
        "y",
        fitted.alias("fitted"),
        F.lit(slope).alias("slope"),
        F.lit(intercept).alias("intercept"),
        F.lit(rmse).cast("double").alias("rmse"),
        F.lit(r2).cast("double").alias("r2"),
    )


def predict_ratings(players: DataFrame, slope: float, intercept: float, as_of: Column) -> DataFrame:
    """(player_id, x, predicted, retired) for players with a birth date."""
    x = age_squared(F.col("birth_date"), as_of)
    predicted = F.lit(intercept) + F.lit(slope) * x
    return players.filter(F.col("birth_date").isNotNull()).select(
        "player_id", x.alias("x"), predicted.alias("predicted"), (predicted < F.lit(RETIRED_BELOW)).alias("retired")
    )


def fit_with_mllib(training: DataFrame) -> tuple[float, float]:
    """The same fit through MLlib's LinearRegression (for comparison)."""
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import LinearRegression

    data = training.select(array_to_vector(F.array("x")).alias("features"), F.col("y").alias("label"))
    model = LinearRegression(maxIter=100, regParam=REG_PARAM, elasticNetParam=ELASTIC_NET, tol=1e-12).fit(data)
    return float(model.coefficients[0]), float(model.intercept)


TUNING_SETTINGS = tuple((reg, share) for reg in (0.001, 0.01, 0.1, 0.3) for share in (0.0, 0.8))
FOLDS = 5


def held_out_predictions(training: DataFrame, settings: tuple[tuple[float, float], ...] = TUNING_SETTINGS) -> DataFrame:
    """Each training row predicted by the other folds' line, per (regularization, L1 share) setting.

    Columns: reg, l1_share, player_id, fold (player_id modulo 5), x, y,
    predicted, rmse (of the whole setting). The moments of the other folds
    are five rows, so they and the settings' errors are broadcast.
    """
    rows = training.select("player_id", F.pmod("player_id", F.lit(FOLDS)).cast("int").alias("fold"), "x", "y")
    others = F.filter(F.sequence(F.lit(0), F.lit(FOLDS - 1)), lambda f: f != F.col("fold"))
    moments = rows.select(F.explode(others).alias("fold"), "x", "y").groupBy("fold").agg(
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.stddev_pop("x").alias("sx"),
        F.stddev_pop("y").alias("sy"),
        F.covar_pop("x", "y").alias("cxy"),
    )
    choices = F.array(*[F.struct(F.lit(float(reg)).alias("reg"), F.lit(float(share)).alias("l1_share")) for reg, share in settings])
    tried = rows.join(F.broadcast(moments), "fold", "left").select("*", F.inline(choices))
    z = F.col("cxy") / F.col("sx")
    shrunk = F.signum(z) * F.greatest(F.abs(z) - F.col("reg") * F.col("l1_share"), F.lit(0.0))
    line = shrunk / (F.col("sx") * (1 + F.col("reg") * (1 - F.col("l1_share")) / F.col("sy")))
    slope = F.when((F.col("sx") == 0) | (F.col("sy") == 0), 0.0).otherwise(line)
    tried = tried.withColumn("predicted", F.col("my") + slope * (F.col("x") - F.col("mx")))
    errors = tried.groupBy("reg", "l1_share").agg(F.sqrt(F.avg(F.pow(F.col("y") - F.col("predicted"), 2))).alias("rmse"))
    return tried.join(F.broadcast(errors), ["reg", "l1_share"]).select(
        "reg", "l1_share", "player_id", "fold", "x", "y", "predicted", "rmse"
    )
