"""An expected-goals model: the chance of a goal from where and how a shot was taken."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.marts import events_of_type

GOAL_X, GOAL_Y, HALF_WIDTH = 120.0, 40.0, 4.0  # centre of the goal and half the distance of its posts
FEATURES = ["distance", "angle", "header"]


def located_shots(fact_events: DataFrame, event_types: DataFrame) -> DataFrame:
    """Shots of periods 1 to 4 taken from a known place in front of the goal line, with the model's features.

    ``angle`` is the one between the lines to the two posts. Rows equal in all
    columns count once.
    """
    shots = fact_events.where(F.col("period").between(1, 4) & (F.col("location_x") < GOAL_X) & F.col("location_y").isNotNull())
    shots = events_of_type(shots, event_types, "Shot").distinct()
    ahead, aside = GOAL_X - F.col("location_x"), GOAL_Y - F.col("location_y")
    return shots.select(
        "event_id", "match_id", "shot_xg",
        F.hypot(ahead, aside).alias("distance"),
        (F.atan2(aside + HALF_WIDTH, ahead) - F.atan2(aside - HALF_WIDTH, ahead)).alias("angle"),
        F.col("shot_body_part").eqNullSafe("Head").cast("double").alias("header"),
        F.col("shot_outcome").eqNullSafe("Goal").cast("double").alias("goal"),
    )


def fit(shots: DataFrame) -> PipelineModel:
    """Logistic regression on scaled features; half the sum of squared weights is added to the log-likelihood's loss.

    ``shots`` are stored rows of :func:`located_shots`, at least one. The
    scaler divides by the sample deviation and the solver averages the loss
    over the shots; the penalty makes up for both.
    """
    n = shots.count()
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="measured")
    scaler = StandardScaler(inputCol="measured", outputCol="scaled", withMean=True)
    scaling = scaler.fit(assembler.transform(shots))
    regression = LogisticRegression(
        featuresCol="scaled", labelCol="goal", family="binomial", regParam=(n - 1) / n**2, standardization=False, maxIter=500, tol=1e-12
    )
    return PipelineModel([assembler, scaling, regression.fit(scaling.transform(assembler.transform(shots)))])


def value(model: PipelineModel, shots: DataFrame) -> DataFrame:
    """Every shot with the xG it came with and the model's chance of a goal."""
    return model.transform(shots).select("event_id", "match_id", "shot_xg", vector_to_array("probability")[1].alias("model_xg"))
