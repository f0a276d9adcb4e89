"""Purchase propensity: learn each session's chance of a purchase and score new sessions.

Features per session: the product types it viewed (one flag per type), the
buyer's state, the session's device and traffic source, all as stored. The
label is whether the session holds a purchase event. Sessions that start
before a cut date train a logistic regression (Spark ML, distributed); later
sessions are scored, so the model is evaluated on sessions it never saw.

Everything is built with joins and aggregations on Spark; the model itself is
a Spark ML pipeline, so training scales with the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.session import shared_dir

PRODUCT_TYPES = ("handgun", "rifle", "ammo", "accessory")
CATEGORICAL = ("state", "device_type", "traffic_source")


def session_features(
    events: DataFrame,
    sessions: DataFrame,
    users: DataFrame,
    products: DataFrame,
    product_types: Sequence[str] = PRODUCT_TYPES,
) -> DataFrame:
    """One row per session with its feature columns and purchase label.

    Product types count as touched when viewed, so that features never follow
    from the purchase. A session without events has touched none and bought
    nothing. A user with several states takes the smallest; a session with several
    rows takes its first start and smallest device and source.
    """
    typed = events.filter(F.col("session_id").isNotNull()).join(
        products.select("product_id", "product_type"), "product_id", "left"
    )
    per_session = typed.groupBy("session_id").agg(
        *[
            F.coalesce(F.bool_or((F.col("event_type") == "view_product") & (F.col("product_type") == kind)), F.lit(False)).cast("double").alias(f"touched_{kind}")
            for kind in product_types
        ],
        F.coalesce(F.bool_or(F.col("event_type") == "purchase"), F.lit(False)).cast("double").alias("label"),
    )
    visits = sessions.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("session_start").alias("session_start"),
        F.min("device_type").alias("device_type"),
        F.min("traffic_source").alias("traffic_source"),
    )
    states = users.groupBy("user_id").agg(F.min("state").alias("state"))
    with_events = visits.join(per_session, "session_id", "left").fillna(0.0, [*(f"touched_{k}" for k in product_types), "label"])
    return with_events.join(states, "user_id", "left")


def _pipeline(product_types: Sequence[str]) -> Pipeline:
    indexer = StringIndexer(
        inputCols=list(CATEGORICAL),
        outputCols=[f"{c}_index" for c in CATEGORICAL],
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_index" for c in CATEGORICAL],
        outputCols=[f"{c}_vector" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"touched_{k}" for k in product_types] + [f"{c}_vector" for c in CATEGORICAL],
        outputCol="features",
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def fit_propensity(features: DataFrame, product_types: Sequence[str] = PRODUCT_TYPES) -> PipelineModel:
    """Fit the feature pipeline and logistic regression on labelled sessions."""
    return _pipeline(product_types).fit(features)


def score_sessions(model: PipelineModel, features: DataFrame) -> DataFrame:
    """session_id, its features as stored, the purchase probability and the observed label."""
    scored = model.transform(features)
    return scored.select(
        "session_id",
        "session_start",
        "state",
        "device_type",
        "traffic_source",
        vector_to_array("probability")[1].alias("purchase_probability"),
        (F.col("label") > 0).alias("purchased"),
    )


def purchase_propensity(
    events: DataFrame,
    sessions: DataFrame,
    users: DataFrame,
    products: DataFrame,
    cut: str = "2026-05-15",
) -> DataFrame:
    """Train on sessions starting before ``cut``; score the sessions from ``cut`` on."""
    features = session_features(events, sessions, users, products)
    # Written once to the shared checkpoint folder: training reads it several times.
    shared_dir(features.sparkSession)
    features = features.checkpoint()
    boundary = F.to_timestamp_ntz(F.lit(f"{cut} 00:00:00"))
    train = features.filter(F.col("session_start") < boundary)
    new = features.filter(F.col("session_start") >= boundary)
    model = fit_propensity(train)
    return score_sessions(model, new)


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of scored sessions against their labels."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="purchase_probability", labelCol="label")
    return evaluator.evaluate(scored.withColumn("label", F.col("purchased").cast("double")))
