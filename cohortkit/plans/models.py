"""Models learned from the warehouse and the received vitals, trained with Spark ML.

* `frailty_score_model`: a linear regression of the numeric frailty score on
  every patient's other features (age, sex, smoking status, latest body
  measurements, deprivation ranks, inhaler flags, chest CT and pulmonary
  function history). Patients whose latest score is missing or does not
  parse as a number get a prediction; patients with a score are split into
  training and held-out rows so the fit can be judged.
* `followup_visit_model`: a logistic regression of "has at least one
  follow-up encounter in the follow-up year" on the cohort feature table,
  giving each cohort patient a probability.
* `unit_slip_model`: per outside patient and measure, a robust reference
  value (the patient's median reading, or the population median when the
  patient has too few readings or an implausible median); a weight or
  temperature reading is called a unit slip when converting it from the
  suspected unit (grams, Fahrenheit) brings it closer to the reference.

Every feature is a per-patient aggregate computed by hash aggregation and
joined on the patient key. The train/held-out split is a hash of the key, so
it does not depend on partitioning or on recomputation after a lost executor.
Fitting runs as distributed Spark ML jobs; no rows are collected.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.text import number_in
from cohortkit.operators.joins import broadcast_if_small
from cohortkit.plans.features import (
    area_deprivation,
    frailty_score,
    latest_vitals,
    medication_flags,
    procedure_history,
)
from cohortkit.settings import DEFAULT_COHORT, CohortSettings
from cohortkit.sources.stores import materialize
from cohortkit.sources.tables import Tables

NUMERIC_FEATURES: tuple[str, ...] = (
    "Age", "MultiRacial", "WeightInKg", "HeightInCentimeters", "BodyMassIndex",
    "NationalPercentileRank", "StateDecileRank",
)
CATEGORICAL_FEATURES: tuple[str, ...] = ("Sex", "SmokingStatus")
FLAG_FEATURES: tuple[str, ...] = ("LAMA", "LABA", "ICS", "CTChestPerformed", "PFTPerformed")

HELD_OUT_PERCENT = 20
TRAIN, TEST, PREDICT = "train", "test", "predict"


def held_out(key: str, percent: int = HELD_OUT_PERCENT) -> Column:
    """True for the rows of the held-out share, chosen by a hash of `key`."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(100)) < percent


def patient_features(tables: Tables, settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """One row per patient of `patient_dim` with the model features (frailty excluded)."""
    s = settings
    patients = tables["patient_dim"].select(
        "PatientKey", "DurableKey", F.col("AgeInYears").alias("Age"), "MultiRacial", "Sex", "SmokingStatus")
    vitals = latest_vitals(tables["encounter_fact"], s.cutoff).select(
        "PatientKey", "WeightInKg", "HeightInCentimeters", "BodyMassIndex")
    deprivation = area_deprivation(tables["patient_dim"], tables["area_deprivation_index_fact"])
    meds = medication_flags(tables["medication_order_fact"], s)
    procs = procedure_history(tables["procedure_fact"], s).select("PatientKey", "CTChestPerformed", "PFTPerformed")
    return (patients.join(vitals, "PatientKey", "left")
            .join(deprivation, "PatientKey", "left")
            .join(meds, "PatientKey", "left")
            .join(procs, "PatientKey", "left"))


def _feature_pipeline(df: DataFrame) -> tuple[DataFrame, list]:
    """Numeric columns (0 when missing) with missing indicators, yes/no flags as numbers, and the encoding stages.

    A missing value is coded as 0 plus an indicator column, so the models
    learn their own offset for it and a column that is missing everywhere
    still works.
    """
    numeric = [c for c in NUMERIC_FEATURES if c in df.columns]
    flags = [c for c in FLAG_FEATURES if c in df.columns]
    cats = [c for c in CATEGORICAL_FEATURES if c in df.columns]
    prepared = df.select(
        "*",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_num_{c}") for c in numeric],
        *[F.col(c).isNull().cast("double").alias(f"_missing_{c}") for c in numeric],
        *[(F.col(c) == "Y").cast("double").alias(f"_yes_{c}") for c in flags],
        *[F.col(c).isNull().cast("double").alias(f"_unknown_{c}") for c in flags],
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(f"_cat_{c}") for c in cats],
    ).fillna(0.0, subset=[f"_yes_{c}" for c in flags])
    indexers = [StringIndexer(inputCol=f"_cat_{c}", outputCol=f"_idx_{c}", handleInvalid="keep") for c in cats]
    encoder = OneHotEncoder(inputCols=[f"_idx_{c}" for c in cats], outputCols=[f"_vec_{c}" for c in cats],
                            handleInvalid="keep")
    inputs = ([f"_num_{c}" for c in numeric] + [f"_missing_{c}" for c in numeric]
              + [f"_yes_{c}" for c in flags] + [f"_unknown_{c}" for c in flags] + [f"_vec_{c}" for c in cats])
    assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")
    stages = [*indexers]
    if cats:
        stages.append(encoder)
    stages.append(assembler)
    return prepared, stages


def fit_and_score(rows: DataFrame, label: str, key: str, estimator, output: str,
                  probability: bool = False) -> DataFrame:
    """Fit `estimator` on labelled, not held-out rows; add `output` (prediction or probability) and Split.

    Rows with a NULL label are scored with Split 'predict'. With no training
    rows the prediction is NULL, since nothing can be learned.
    """
    prepared, stages = _feature_pipeline(rows)
    prepared = materialize(prepared.withColumn(
        "Split", F.when(F.col(label).isNull(), F.lit(PREDICT)).when(held_out(key), F.lit(TEST)).otherwise(F.lit(TRAIN))))
    train = prepared.where(F.col("Split") == TRAIN)
    if train.isEmpty():
        return prepared.withColumn(output, F.lit(None).cast("double"))
    model = Pipeline(stages=[*stages, estimator.setFeaturesCol("features").setLabelCol(label)]).fit(train)
    scored = model.transform(prepared)
    value = vector_to_array("probability")[1] if probability else F.col("prediction")
    return scored.withColumn(output, value.cast("double"))


def frailty_score_model(tables: Tables, settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """Per patient: the observed numeric frailty score (NULL if missing or unparseable), the model's score and the split."""
    s = settings
    scores = frailty_score(tables["patient_attribute_value_dim"], s.frailty_attribute, s.frailty_cutoff).select(
        F.col("PatientDurableKey").alias("DurableKey"), number_in("Score").alias("ObservedScore"))
    rows = patient_features(tables, s).join(scores, "DurableKey", "left")
    # Versions of one person share their score, so they fall on the same side of the split.
    estimator = LinearRegression(regParam=0.01, elasticNetParam=0.0, maxIter=50)
    scored = fit_and_score(rows, "ObservedScore", "DurableKey", estimator, "PredictedScore")
    return scored.select("PatientKey", "DurableKey", "ObservedScore", "PredictedScore", "Split")


def followup_visit_model(features: DataFrame, visits: DataFrame) -> DataFrame:
    """Per cohort patient: whether they had a follow-up encounter, the model's probability of one, and the split.

    `features` is the cohort feature table, `visits` the cohort's follow-up encounters.
    """
    counts = visits.groupBy("PatientKey").agg(F.count(F.lit(1)).alias("FollowupVisits"))
    rows = features.join(counts, "PatientKey", "left").withColumn(
        "HasFollowup", (F.coalesce(F.col("FollowupVisits"), F.lit(0)) > 0).cast("double"))
    estimator = LogisticRegression(regParam=0.01, maxIter=100)
    scored = fit_and_score(rows, "HasFollowup", "PatientKey", estimator, "Probability", probability=True)
    return scored.select("PatientKey", F.col("HasFollowup").cast("int").alias("HasFollowup"), "Probability", "Split")


# ---------------------------------------------------------------- unit slips

# Measure, raw column (kilograms, Celsius) and the slip it may show: the unit the
# value was keyed in instead. `_unslipped` converts such a value back.
UNIT_SLIPS: tuple[tuple[str, str, str], ...] = (
    ("WEIGHT", "VTL_WEIGHT", "grams as kilograms"),
    ("TEMP", "VTL_TEMP", "fahrenheit as celsius"),
)


def _unslipped(measure: str, value: Column) -> Column:
    if measure == "WEIGHT":
        return value / 1000.0
    return (value - 32.0) / 1.8


def unit_slip_model(lines: DataFrame, headers: DataFrame, min_readings: int = 3,
                    plausible_factor: float = 3.0) -> DataFrame:
    """Every positive weight and temperature reading, its reference value and the slip it shows, if any.

    The reference is the median of the patient's readings of the measure when
    the patient has at least `min_readings` of them and that median lies
    within `plausible_factor` of the population median; otherwise the
    population median. A reading is a slip when its value converted from the
    suspected unit is closer (in ratio) to the reference than the value itself.
    """
    patients = headers.select("DOCUMENT_ID", "PAT_ID")
    keyed = lines.join(patients, "DOCUMENT_ID", "left")
    readings = None
    for measure, column, _ in UNIT_SLIPS:
        part = keyed.where(F.col(column) > 0).select(
            "DOCUMENT_ID", "LINE", "VTL_REF_ID", "PAT_ID", F.lit(measure).alias("Measure"),
            F.col(column).cast("double").alias("Value"))
        readings = part if readings is None else readings.unionByName(part)
    readings = materialize(readings)
    population = broadcast_if_small(readings.groupBy("Measure").agg(
        F.percentile_approx("Value", 0.5, 10_000).alias("PopulationMedian")))
    known = F.col("PAT_ID").isNotNull()
    per_patient = materialize(readings.where(known).groupBy("PAT_ID", "Measure").agg(
        F.percentile_approx("Value", 0.5, 10_000).alias("PatientMedian"),
        F.count(F.lit(1)).alias("PatientReadings")))
    # Readings without a patient go round the join, where they would all meet in one task.
    joined = readings.where(known).join(per_patient, ["PAT_ID", "Measure"]).unionByName(
        readings.where(~known), allowMissingColumns=True).join(population, "Measure")
    log_factor = math.log(plausible_factor)
    patient_ok = ((F.col("PatientReadings") >= min_readings)
                  & (F.abs(F.log(F.col("PatientMedian") / F.col("PopulationMedian"))) <= log_factor))
    reference = F.when(patient_ok, F.col("PatientMedian")).otherwise(F.col("PopulationMedian"))
    with_ref = joined.withColumn("Reference", reference).withColumn(
        "ReferenceSource", F.when(patient_ok, F.lit("patient")).otherwise(F.lit("population")))
    corrected = None
    slip = None
    for measure, _, label in UNIT_SLIPS:
        fixed = _unslipped(measure, F.col("Value"))
        is_measure = F.col("Measure") == measure
        corrected = (F.when(is_measure, fixed) if corrected is None else corrected.when(is_measure, fixed))
        closer = (fixed > 0) & (F.abs(F.log(fixed / F.col("Reference")))
                                < F.abs(F.log(F.col("Value") / F.col("Reference"))))
        slip = (F.when(is_measure & closer, F.lit(label)) if slip is None
                else slip.when(is_measure & closer, F.lit(label)))
    return with_ref.withColumn("Slip", slip).withColumn(
        "CorrectedValue", F.when(F.col("Slip").isNotNull(), corrected).otherwise(F.col("Value"))
    ).select("DOCUMENT_ID", "LINE", "VTL_REF_ID", "PAT_ID", "Measure", "Value", "Reference", "ReferenceSource",
             "Slip", "CorrectedValue")
