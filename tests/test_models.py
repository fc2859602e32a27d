"""Models learn a relation planted in rows the tests build, judged on held-out rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cohortkit.plans.models import followup_visit_model, frailty_score_model, unit_slip_model
from cohortkit.sources.schemas import table_schema
from cohortkit.sources.tables import Tables


def _frame(spark, name, rows):
    return spark.createDataFrame(rows, table_schema(name))


def test_frailty_model_learns_age_relation(spark):
    rng = random.Random(7)
    patients, encounters, values = [], [], []
    for key in range(1, 601):
        age = rng.randint(20, 95)
        patients.append((key, key + 10_000, f"M{key}", age, None, rng.choice(["F", "M"]), None,
                         None, None, None, None, None, 0, None, rng.choice(["Never", "Former", None]), None))
        encounters.append((key, key, 20220101, 20220101, None, None, None, rng.randint(50_000, 90_000),
                           Decimal("170.00"), Decimal("25.00")))
        score = 0.05 + 0.006 * age + rng.gauss(0, 0.01)
        text = "pending" if key % 10 == 0 else f"{score:.3f} (pct = 50)"
        values.append((key + 10_000, 1, "FRAILTY", 20220601, dt.date(2022, 6, 1), text))
    tables = Tables.from_frames(spark, {
        "patient_dim": _frame(spark, "patient_dim", patients),
        "encounter_fact": _frame(spark, "encounter_fact", encounters),
        "area_deprivation_index_fact": _frame(spark, "area_deprivation_index_fact", []),
        "medication_order_fact": _frame(spark, "medication_order_fact", []),
        "procedure_fact": _frame(spark, "procedure_fact", []),
        "patient_attribute_value_dim": _frame(spark, "patient_attribute_value_dim", values),
    })
    scored = frailty_score_model(tables)
    assert scored.count() == 600
    by_split = {r["Split"]: r for r in scored.groupBy("Split").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg((F.col("ObservedScore") - F.col("PredictedScore")) ** 2)).alias("rmse"),
        F.stddev("ObservedScore").alias("sd"),
        F.count("PredictedScore").alias("predicted"),
    ).collect()}
    assert by_split["predict"]["n"] == 60 and by_split["predict"]["predicted"] == 60
    test = by_split["test"]
    assert test["n"] > 50
    assert test["rmse"] < 0.2 * test["sd"]


def test_followup_model_separates_held_out_patients(spark):
    rng = random.Random(11)
    features, visits = [], []
    for key in range(1, 801):
        age = rng.randint(20, 90)
        flag = rng.choice(["Y", "N", None])
        features.append((key, age, flag, rng.choice(["F", "M"])))
        if age + rng.gauss(0, 8) > 55:
            visits.extend([(key, 20230401 + i) for i in range(rng.randint(1, 3))])
    feats = spark.createDataFrame(features, "PatientKey bigint, Age int, LAMA string, Sex string")
    vis = spark.createDataFrame(visits, "PatientKey bigint, DateKey int")
    scored = followup_visit_model(feats, vis)
    assert scored.count() == 800
    test = scored.where(F.col("Split") == "test").select(
        F.col("HasFollowup").cast("double").alias("label"), F.col("Probability").alias("rawPrediction"))
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(test)
    assert auc > 0.85


def test_unit_slips_found_exactly(spark):
    def line(doc, n, weight=None, temp=None):
        return (doc, None, n, f"R{doc}-{n}", None, None, None,
                None if weight is None else Decimal(weight), None, None, None, None,
                None if temp is None else Decimal(temp), None, None)

    lines = [
        # Patient A: five ordinary weights and one keyed in grams; one temperature in Fahrenheit.
        *[line(1, i, weight=w, temp="36.8") for i, w in enumerate(["71.2", "70.5", "70.9", "72.0", "71.1"])],
        line(1, 9, weight="71000", temp="98.6"),
        # Patient B: a single reading in grams, judged against everyone's median.
        line(2, 1, weight="64000"),
        # Patient C: most weights keyed in grams, so the patient's own median is implausible.
        *[line(3, i, weight=w) for i, w in enumerate(["90100", "90200", "90300"])],
        line(3, 5, weight="90.2"),
        # A zero and a negative weight are not readings to judge; a line without a header has no patient.
        line(4, 1, weight="0", temp="-1"),
        line(5, 1, weight="68.0", temp="37.1"),
    ]
    headers = [(1, "A", 51, None), (2, "B", 51, None), (3, "C", 51, None), (4, "D", 51, None)]
    got = unit_slip_model(_frame(spark, "docs_rcvd_vtls", lines), _frame(spark, "docs_rcvd", headers)).collect()
    slips = {(r["DOCUMENT_ID"], r["LINE"], r["Measure"]): r["Slip"] for r in got if r["Slip"] is not None}
    assert slips == {
        (1, 9, "WEIGHT"): "grams as kilograms",
        (1, 9, "TEMP"): "fahrenheit as celsius",
        (2, 1, "WEIGHT"): "grams as kilograms",
        (3, 0, "WEIGHT"): "grams as kilograms",
        (3, 1, "WEIGHT"): "grams as kilograms",
        (3, 2, "WEIGHT"): "grams as kilograms",
    }
    assert len(got) == 19
    corrected = {(r["DOCUMENT_ID"], r["LINE"], r["Measure"]): r["CorrectedValue"] for r in got}
    assert abs(corrected[(1, 9, "TEMP")] - 37.0) < 1e-9
    assert corrected[(1, 9, "WEIGHT")] == 71.0
    sources = {(r["DOCUMENT_ID"], r["Measure"]): r["ReferenceSource"] for r in got}
    assert sources[(1, "WEIGHT")] == "patient" and sources[(2, "WEIGHT")] == "population"
    assert sources[(3, "WEIGHT")] == "population" and sources[(5, "WEIGHT")] == "population"


def test_models_cover_every_row_of_the_odd_tables(spark, odd):
    from cohortkit import jobs
    tables = Tables.open(spark, odd)
    frailty = jobs.frailty_score_model(spark, odd)
    assert frailty.count() == tables["patient_dim"].count()
    assert frailty.where(F.col("PredictedScore").isNull()).count() == 0
    followup = jobs.followup_visit_model(spark, odd)
    cohort = features_of(spark, odd)
    assert followup.count() == cohort.count()
    assert followup.where(F.col("Probability").isNull() | ~F.col("Probability").between(0, 1)).count() == 0
    slips = jobs.unit_slip_model(spark, odd)
    assert slips.where(F.col("Reference").isNull()).count() == 0


def features_of(spark, root):
    from cohortkit.plans import features
    return features.cohort_features(Tables.open(spark, root))


def test_versions_of_one_person_are_on_one_side_of_the_split(spark, sf001):
    rows = frailty_score_model(Tables.open(spark, sf001)).where("DurableKey IS NOT NULL AND ObservedScore IS NOT NULL")
    assert rows.groupBy("DurableKey").agg(F.countDistinct("Split").alias("n")).where("n > 1").isEmpty()
