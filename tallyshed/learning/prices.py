"""Estimate car prices from engine size, horsepower, weight and length."""

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, log, sqrt

from tallyshed.learning.holdout import with_holdout
from tallyshed.sinks.store import Draft

FEATURES = ["engine_size", "horsepower", "curb_weight", "body_length"]


def estimate_prices(draft: Draft, specs: DataFrame) -> None:
    """Train a price regression and write the `model`, `prediction` table and `held_out_rmse` fact.

    The model is a linear regression on log price, fitted in one pass. Predictions are clipped to
    the training price range so that outlier features cannot produce extreme prices, and rounded to
    three decimals to match the source prices. Without training data, all predictions are 0.
    """
    price = col("price_in_thousands")
    cars = with_holdout(specs.dropna(subset=FEATURES), price > 0, ["car_id"])
    training = cars.filter((price > 0) & ~col("held_out")).withColumn(
        "label", log(price)
    )
    min_price, max_price = training.agg(F.min(price), F.max(price)).first()
    if min_price is None:
        scored = cars.withColumn("estimated_price", lit(0.0))
    else:
        clipped_sql = f"greatest({math.log(min_price)}D, least({math.log(max_price)}D, prediction))"
        stages = [
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LinearRegression(solver="normal", regParam=1e-6),
            SQLTransformer(
                statement=f"SELECT *, round(exp({clipped_sql}), 3) AS estimated_price FROM __THIS__"
            ),
        ]
        model = Pipeline(stages=stages).fit(training)
        model.save(draft.new_report_folder("model"))
        scored = model.transform(cars)

    predictions = scored.select("car_id", price, "held_out", "estimated_price")
    draft.write(replace={"prediction": predictions})
    rmse = sqrt(avg((col("estimated_price") - price) ** 2))
    held_out = draft.table("prediction").filter("held_out")
    draft.facts["held_out_rmse"] = held_out.agg(rmse).first()[0]
