"""Predictive models trained with Spark ML on mart features.

Each model splits its rows into training and held-out sets by a hash of
the patient id (stable across runs and partitionings, and no patient is on
both sides), trains a distributed estimator and scores every row.  Fitting
reads its rows many times, so they are stored first.  Features are built with
built-in expressions; categorical columns are indexed and one-hot encoded
inside the ML pipeline.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import expressions as X
from carelake.operators.mart import Mart, high_utilizer_flag
from carelake.session import stored
from carelake.sources.extracts import SourceTables

HOLDOUT_PERCENT = 20
SEED = 20260101
SEGMENTS = 4
FORECAST_HORIZON_DAYS = 180


def holdout_flag(key: str = "patient_id"):
    """True for the held-out share of keys, by a stable hash."""
    return (F.abs(F.xxhash64(F.col(key), F.lit(SEED))) % 100) < HOLDOUT_PERCENT


def _categorical(cols):
    stages, outs = [], []
    for c in cols:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_ix", outputCol=f"{c}_oh", handleInvalid="keep"))
        outs.append(f"{c}_oh")
    return stages, outs


def _classifier(frame: DataFrame, categorical, numeric, label: str) -> DataFrame:
    stages, cat_out = _categorical(categorical)
    stages.append(VectorAssembler(inputCols=cat_out + list(numeric), outputCol="features",
                                  handleInvalid="keep"))
    stages.append(LogisticRegression(featuresCol="features", labelCol=label, maxIter=50,
                                     regParam=0.01))
    model = Pipeline(stages=stages).fit(frame.where(~F.col("held_out")))
    return model.transform(frame).withColumn(
        "probability", vector_to_array("probability")[1])


READMISSION_CATEGORIES = ["encounter_type", "service_line", "known_segment", "discharge_disposition"]
READMISSION_NUMBERS = ["age_years", "stay_hours", "prior_encounters", "prior_emergency_visits", "known_abnormal_labs",
                       "known_cost"]


def readmission_features(mart: Mart, encounters: DataFrame, history: DataFrame) -> DataFrame:
    """One row per readmission row: what was known at discharge, and the label.

    ``history`` is the result of :func:`carelake.operators.training.readmission_training_table`.
    """
    patients = mart.dim_patient.select("patient_id", "risk_segment", F.col("age_years").cast("double").alias("age_years"))
    stays = encounters.select("encounter_id", "discharge_disposition",
                              X.stay_hours().cast("double").alias("stay_hours"))
    known = history.select("encounter_id", F.col("risk_segment").alias("known_segment"), *[
        F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(c) for c in READMISSION_NUMBERS[2:]])
    return (mart.mart_readmission_30d.join(stays, "encounter_id").join(known, "encounter_id")
            .join(patients, "patient_id")
            .select("encounter_id", "patient_id", "risk_segment", *READMISSION_CATEGORIES, *READMISSION_NUMBERS,
                    F.col("readmitted_30d").cast("double").alias("label"), holdout_flag().alias("held_out")))


def readmission_risk_model(features: DataFrame) -> DataFrame:
    """Probability of a 30-day readmission for every row of :func:`readmission_features`."""
    scored = _classifier(features, READMISSION_CATEGORIES, READMISSION_NUMBERS, "label")
    return scored.select("encounter_id", "patient_id", "held_out",
                         F.col("label").cast("int").alias("readmitted_30d"), "probability")


def readmission_risk_by_segment_calibration(features: DataFrame, folds: int = 3) -> DataFrame:
    """How well the readmission model's scores match what happened, per risk segment.

    Patients are dealt into ``folds`` parts, and each part is scored by a model that was fitted on the others.
    ``calibration_error`` compares mean score and observed rate within ten score bands, weighted by their rows.
    """
    part = F.pmod(F.xxhash64("patient_id", F.lit(SEED)), F.lit(folds))
    scored = reduce(DataFrame.unionByName, [
        _classifier(features.withColumn("held_out", part == k), READMISSION_CATEGORIES, READMISSION_NUMBERS, "label")
        .where("held_out").select("risk_segment", "label", "probability") for k in range(folds)])
    band = F.least(F.floor(F.col("probability") * 10), F.lit(9))
    bands = scored.groupBy("risk_segment", band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("readmitted"), F.sum("probability").alias("scores"),
        F.sum((F.col("probability") - F.col("label")) ** 2).alias("squares"))
    n = F.sum("n")
    return bands.groupBy("risk_segment").agg(
        n.alias("index_encounters"), F.sum("readmitted").cast("bigint").alias("readmissions_30d"),
        (F.sum("readmitted") / n).alias("observed_rate"), (F.sum("scores") / n).alias("mean_score"),
        (F.sum("squares") / n).alias("brier_score"),
        (F.sum(F.abs(F.col("scores") - F.col("readmitted"))) / n).alias("calibration_error"))


def claim_denial_model(loaded: SourceTables) -> DataFrame:
    """Probability that each claim is denied, from payer, encounter and amount."""
    enc = loaded.encounters.select("encounter_id", "encounter_type", "service_line",
                                   (X.micros_between("admit_datetime", "discharge_datetime")
                                    / X.MICROS_PER_HOUR).alias("stay_hours"))
    frame = stored(
        loaded.claims.join(enc, "encounter_id", "left")
        .select("claim_id", "patient_id", "payer", "encounter_type", "service_line",
                F.coalesce("stay_hours", F.lit(0.0)).alias("stay_hours"),
                F.col("allowed_amount").cast("double").alias("allowed_amount"),
                F.log1p(F.greatest(F.col("allowed_amount"), F.lit(0.0))).alias("log_amount"),
                F.col("denied_flag").cast("double").alias("label"),
                holdout_flag().alias("held_out")))
    scored = _classifier(frame, ["payer", "encounter_type", "service_line"],
                         ["stay_hours", "allowed_amount", "log_amount"], "label")
    return scored.select("claim_id", "patient_id", "held_out",
                         F.col("label").cast("int").alias("denied_flag"), "probability")


def diagnosis_group(code):
    """Category of a diagnosis code, also with a subcode or text after it (I50.9 -> I50); other text stays whole."""
    text = F.upper(F.trim(code))
    category = F.regexp_extract(text, r"^([A-Z][0-9][0-9A-Z])(?![0-9A-Z])", 1)
    return F.when(category != "", category).otherwise(text)


def length_of_stay_model(loaded: SourceTables, mart: Mart) -> DataFrame:
    """Predicted stay in hours, from what is known at admission."""
    pat = mart.dim_patient.select("patient_id", "risk_segment")
    frame = stored(
        loaded.encounters.join(pat, "patient_id", "left")
        .select("encounter_id", "patient_id", "encounter_type", "service_line", "risk_segment",
                diagnosis_group(F.col("primary_diagnosis_code")).alias("diagnosis"),
                (X.micros_between("admit_datetime", "discharge_datetime")
                 / X.MICROS_PER_HOUR).alias("stay_hours"),
                holdout_flag().alias("held_out")))
    stages, cat_out = _categorical(["encounter_type", "service_line", "risk_segment", "diagnosis"])
    stages.append(VectorAssembler(inputCols=cat_out, outputCol="features"))
    stages.append(GBTRegressor(featuresCol="features", labelCol="stay_hours", maxIter=30,
                               maxDepth=4, seed=SEED))
    model = Pipeline(stages=stages).fit(frame.where(~F.col("held_out")))
    return (model.transform(frame)
            .select("encounter_id", "patient_id", "held_out", "stay_hours",
                    F.col("prediction").alias("predicted_stay_hours")))


def patient_segments_kmeans(journey: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """Utilization segments from standardized (log-scaled) journey features."""
    cols = ["total_encounters", "emergency_visits", "inpatient_stays", "total_cost",
            "total_los_days", "total_lab_orders"]
    frame = stored(journey.select("patient_id", *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0)))
                                                  .alias(c) for c in cols]))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=SEED, maxIter=40),
    ])
    model = pipeline.fit(frame)
    return model.transform(frame).select("patient_id", F.col("segment").cast("int"), *cols)


def high_utilizer_forecast(loaded: SourceTables, horizon_days: int = FORECAST_HORIZON_DAYS) -> DataFrame:
    """Probability that a patient becomes a high utilizer in the ``horizon_days`` after the last admission.

    The model learns from the period before: history up to a cutoff ``horizon_days`` before the last
    admission, and whether the mart's high-utilizer rule held for what followed.  It then scores every
    patient on the whole history.  ``past_probability`` and ``high_utilizer_past`` give score and outcome of the
    period that is over, null for patients without history before it; ``held_out`` patients
    took no part in training.
    """
    from carelake.operators.mart import fact_encounter

    fact = stored(fact_encounter(loaded.encounters, loaded.claims).select(
        "patient_id", "encounter_type", "admit_date", "allowed_amount", "length_of_stay_hours"))
    last = fact.agg(F.max("admit_date")).first()[0]
    before = F.col("admit_date") < F.date_sub(F.lit(last), horizon_days)
    inputs = ["encounters", "emergency", "inpatient", "cost", "stay_hours"]

    def history(rows: DataFrame) -> DataFrame:
        return rows.groupBy("patient_id").agg(
            F.count(F.lit(1)).cast("double").alias("encounters"),
            F.count_if(F.col("encounter_type") == "emergency").cast("double").alias("emergency"),
            F.count_if(F.col("encounter_type") == "inpatient").cast("double").alias("inpatient"),
            F.sum("allowed_amount").cast("double").alias("cost"),
            F.sum("length_of_stay_hours").cast("double").alias("stay_hours"))

    followed = (fact.where(~before).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("allowed_amount").alias("c"))
        .select("patient_id", high_utilizer_flag(F.col("n"), F.col("c")).cast("double").alias("label")))
    past = (history(fact.where(before)).join(followed, "patient_id", "left")
            .withColumn("label", F.coalesce("label", F.lit(0.0))).withColumn("coming", F.lit(False)))
    coming = history(fact).withColumn("label", F.lit(0.0)).withColumn("coming", F.lit(True))
    frame = stored(past.unionByName(coming).withColumn("unseen", holdout_flag()))
    scored = _classifier(frame.withColumn("held_out", F.col("unseen") | F.col("coming")), [], inputs, "label")
    of = lambda coming, value: F.max(F.when(F.col("coming") == coming, value))
    return scored.groupBy("patient_id").agg(
        F.max("unseen").alias("held_out"), of(True, F.col("probability")).alias("probability"),
        of(False, F.col("probability")).alias("past_probability"),
        of(False, F.col("label").cast("int")).alias("high_utilizer_past"))
