"""Learning over trips with Spark ML: place clusters by hourly airport profile, and a cancellation model.

Both build their features with DataFrame aggregates and fit distributed Spark ML
estimators; nothing is gathered on the driver beyond the fitted model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabwise.config import DEFAULT, StudyConfig
from cabwise.functions import predicates as P

HOURS = list(range(24))


def place_hour_profiles(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per pickup place: airport requests, driver cancellations, their share and 24 hourly demand shares.

    ``h00``..``h23`` are the place's airport requests in each pickup hour divided by
    all its airport requests with a known hour, so places compare by shape, not size.
    """
    airport = trips.filter(P.flag(P.airport(cfg)) & F.col("pickup_loc").isNotNull())
    adc = P.flag(P.cancelled(cfg) & P.by_driver(cfg))
    totals = airport.groupBy("pickup_loc").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(adc).alias("driver_cancellations"),
        F.count_if(F.col("pickup_hour").isNotNull()).alias("_timed"),
    )
    hourly = (
        airport.filter(F.col("pickup_hour").isNotNull())
        .groupBy("pickup_loc")
        .pivot("pickup_hour", HOURS)
        .agg(F.count(F.lit(1)))
    )
    joined = totals.join(hourly, "pickup_loc", "left")
    shares = [
        F.coalesce(F.try_divide(F.col(f"`{h}`").cast("double"), F.col("_timed").cast("double")), F.lit(0.0)).alias(f"h{h:02d}")
        for h in HOURS
    ]
    return joined.select(
        "pickup_loc",
        "requests",
        "driver_cancellations",
        (F.col("driver_cancellations") / F.col("requests")).alias("cancel_share"),
        *shares,
    )


def location_demand_clusters(trips: DataFrame, k: int = 4, seed: int = 7, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Cluster pickup places by hourly airport demand shape and cancellation share (k-means).

    Columns: pickup_loc, cluster, requests, driver_cancellations, cancel_share,
    peak_hour (the hour with the largest demand share).
    """
    profiles = place_hour_profiles(trips, cfg)
    share_cols = [f"h{h:02d}" for h in HOURS]
    assembler = VectorAssembler(inputCols=[*share_cols, "cancel_share"], outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=50)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(profiles)
    clustered = model.transform(profiles)
    peak = F.array_position(
        F.array(*[F.col(c) for c in share_cols]), F.array_max(F.array(*[F.col(c) for c in share_cols]))
    ) - 1
    return clustered.select(
        "pickup_loc", "cluster", "requests", "driver_cancellations", "cancel_share", peak.cast("int").alias("peak_hour")
    )


MODEL_FEATURES = ("pickup_loc", "pickup_hour", "weekday", "travel_distance")


def cancellation_examples(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Airport requests with a known outcome and pickup date; ``label`` 1.0 when the driver cancelled."""
    rows = trips.filter(
        P.flag(P.airport(cfg)) & F.col("pickup_date").isNotNull() & F.col("status").isin("4", "5")
    )
    return rows.select(
        "order_id",
        "pickup_date",
        F.coalesce(F.col("pickup_loc"), F.lit("")).alias("pickup_loc"),
        "pickup_hour",
        "weekday",
        "travel_distance",
        P.flag(P.cancelled(cfg) & P.by_driver(cfg)).cast("double").alias("label"),
    )


def _classifier_pipeline() -> Pipeline:
    place = StringIndexer(inputCol="pickup_loc", outputCol="place_ix", handleInvalid="keep")
    day = StringIndexer(inputCol="weekday", outputCol="day_ix", handleInvalid="keep")
    hour = StringIndexer(inputCol="hour_text", outputCol="hour_ix", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["place_ix", "day_ix", "hour_ix"], outputCols=["place_v", "day_v", "hour_v"],
                           handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["place_v", "day_v", "hour_v", "distance", "distance_missing"],
                                outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0,
                               maxIter=100)
    return Pipeline(stages=[place, day, hour, onehot, assembler, model])


def _model_inputs(examples: DataFrame) -> DataFrame:
    return examples.withColumns(
        {
            "hour_text": F.coalesce(F.col("pickup_hour").cast("string"), F.lit("unknown")),
            "weekday": F.coalesce(F.col("weekday"), F.lit("unknown")),
            "distance": F.coalesce(F.col("travel_distance"), F.lit(0.0)),
            "distance_missing": F.col("travel_distance").isNull().cast("double"),
        }
    )


def split_by_date(examples: DataFrame, holdout_days: int = 7) -> tuple[DataFrame, DataFrame]:
    """Train on earlier dates and hold out the last ``holdout_days`` pickup dates.

    Only one scalar, the last pickup date, comes back to the driver.
    """
    last = examples.agg(F.max("pickup_date").alias("last")).first()["last"]
    if last is None:
        return examples, examples.limit(0)
    cutoff = F.date_sub(F.lit(last), holdout_days - 1)
    return examples.filter(F.col("pickup_date") < cutoff), examples.filter(F.col("pickup_date") >= cutoff)


def driver_cancel_classifier(trips: DataFrame, holdout_days: int = 7, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Fit a logistic model of airport driver cancellation on earlier dates; score the held-out dates.

    Features: pickup place, pickup hour and weekday (one-hot, unseen values kept
    in their own slot) and distance (missing as 0 with a flag). Returns one row
    per held-out airport request: order_id, pickup_date, the features, ``label``
    and ``cancel_probability``.
    """
    train, test = split_by_date(cancellation_examples(trips, cfg), holdout_days)
    model = _classifier_pipeline().fit(_model_inputs(train))
    scored = model.transform(_model_inputs(test))
    return scored.select(
        "order_id",
        "pickup_date",
        "pickup_loc",
        "pickup_hour",
        "weekday",
        "travel_distance",
        "label",
        vector_to_array("probability")[1].alias("cancel_probability"),
    )


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of held-out ``cancel_probability`` against ``label``."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="cancel_probability", labelCol="label",
                                              metricName="areaUnderROC")
    return evaluator.evaluate(scored)
