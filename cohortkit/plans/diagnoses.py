"""Diagnosis events and the cohort selected from them.

A billing account is coded with diagnoses through a combination key:
account -> bridge rows -> terminology rows. The events are every
(account, bridge row, terminology row) combination whose code is one of the
study codes in the study code system and whose coding date is in the window;
a patient qualifies with at least `min_accounts` distinct accounts among them.

Plan shape: the terminology table is a fixed-size dimension, so the handful of
rows for the study codes is broadcast (after a size check) into the bridge
scan; the bridge rows that survive are joined to the window-filtered accounts
on the combination key. Where the accounts are large, Spark filters their scan
by a Bloom filter of the surviving combinations, so few accounts are shuffled.
Per-patient results are built from per-account and
per-code partial aggregates, so a patient holding a large share of all
accounts is combined map-side and no group's raw rows are ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.dates import month_of
from cohortkit.functions.text import clean_code, sorted_join
from cohortkit.operators.joins import broadcast_if_small, join_selected
from cohortkit.settings import DEFAULT_COHORT, CohortSettings
from cohortkit.sources.stores import materialize
from cohortkit.sources.tables import Tables


def code_terms(tables: Tables, system: str, codes=None) -> DataFrame:
    """Terminology rows (DiagnosisKey, Code) of one code system, optionally limited to `codes`."""
    term = tables["diagnosis_terminology_dim"].where(F.col("Type") == F.lit(system))
    term = term.where(F.col("Value").isin(list(codes)) if codes is not None else F.col("Value").isNotNull())
    return term.select("DiagnosisKey", F.col("Value").alias("Code"))


def diagnosis_events(tables: Tables, settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """Billing accounts coded with a study code in the coding window, one row per matching code.

    Codes compare exactly (no trimming or case folding). Bag semantics: a
    repeated bridge row or several matching diagnoses repeat the account.
    """
    accounts = tables.within("billing_account_fact", settings.window_start, settings.window_end)
    return coded_accounts(accounts, study_combos(tables, settings), settings)


def study_combos(tables: Tables, settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """(DiagnosisComboKey, Code) for every bridge row whose diagnosis has a study code.

    The few terminology rows of the study codes are broadcast (size checked)
    into the bridge scan, which their keys filter, so the bridge is not shuffled.
    """
    terms = code_terms(tables, settings.code_system, settings.codes)
    return join_selected(tables["diagnosis_bridge"], terms, "DiagnosisKey").select("DiagnosisComboKey", "Code")


def coded_accounts(accounts: DataFrame, combos: DataFrame, settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """Accounts (a table or a stream) in the coding window joined to the study combinations."""
    s = settings
    accounts = accounts.where(
        F.col("CodingDateKey").between(s.window_start, s.window_end) & F.col("DiagnosisComboKey").isNotNull()
    )
    return accounts.join(combos, "DiagnosisComboKey").select(
        "BillingAccountKey", "PatientKey", "PrimaryEncounterKey", "CodingDateKey",
        F.col("Code").alias("ICD_Code"),
    )


def events_per_account(events: DataFrame) -> DataFrame:
    """(PatientKey, BillingAccountKey) -> first coding date and number of event rows."""
    return events.groupBy("PatientKey", "BillingAccountKey").agg(
        F.min("CodingDateKey").alias("FirstDate"), F.count(F.lit(1)).alias("EventRows")
    )


def events_per_patient(events: DataFrame) -> DataFrame:
    """PatientKey (NULL included) -> accounts, event rows, first coding date.

    The distinct-account count is a count of per-account groups, so it needs
    no distinct aggregate over a hot patient's raw rows.
    """
    return events_per_account(events).groupBy("PatientKey").agg(
        F.count(F.lit(1)).alias("Accounts"),
        F.sum("EventRows").alias("EventRows"),
        F.min("FirstDate").alias("FirstBillingDate"),
        F.max("BillingAccountKey").alias("AnyAccount"),
    )


def qualified_cohort(events: DataFrame, min_accounts: int = 2) -> DataFrame:
    """Patients (non-NULL key) with at least `min_accounts` distinct accounts among the events."""
    per_patient = events_per_patient(events)
    return per_patient.where(
        F.col("PatientKey").isNotNull() & (F.col("Accounts") >= min_accounts)
    ).select("PatientKey")


def diagnosis_summary(events: DataFrame, min_accounts: int = 2) -> DataFrame:
    """Per qualified patient: first coding date and the sorted list of event codes.

    Events are counted per patient and code, then per patient, so a patient with
    very many accounts reaches each shuffle as one row per code and task. Two
    distinct accounts exist exactly when the least and the greatest differ; a
    higher `min_accounts` needs the accounts themselves, and so a further grouping.
    """
    per_code = events.where(F.col("PatientKey").isNotNull()).groupBy("PatientKey", "ICD_Code").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("CodingDateKey").alias("FirstDate"),
        F.min("BillingAccountKey").alias("LeastAccount"),
        F.max("BillingAccountKey").alias("GreatestAccount"),
    )
    patients = per_code.groupBy("PatientKey").agg(
        F.min("FirstDate").alias("FirstBillingDate"),
        (F.min("LeastAccount") < F.max("GreatestAccount")).alias("Several"),
        sorted_join(F.collect_list(F.struct(F.col("ICD_Code").alias("value"), F.col("n")))).alias("ICD_Codes"),
    )
    if min_accounts == 2:
        patients = patients.where("Several")
    elif min_accounts > 2:
        patients = patients.join(qualified_cohort(events, min_accounts), "PatientKey", "left_semi")
    return patients.select("PatientKey", "FirstBillingDate", "ICD_Codes")


def single_account_patients(events: DataFrame) -> DataFrame:
    """Patients with two or more event rows that all come from one account (never qualified)."""
    per_patient = events_per_patient(events)
    return per_patient.where(
        F.col("PatientKey").isNotNull() & (F.col("Accounts") == 1) & (F.col("EventRows") >= 2)
    ).select("PatientKey", F.col("AnyAccount").alias("BillingAccountKey"), "EventRows")


def monthly_new_diagnoses(events: DataFrame) -> DataFrame:
    """Per yyyyMM month, how many patients had their first event in it."""
    first = events.where(F.col("PatientKey").isNotNull()).groupBy("PatientKey").agg(
        F.min("CodingDateKey").alias("FirstDate")
    )
    return first.groupBy(month_of("FirstDate").alias("Month")).agg(F.count(F.lit(1)).alias("NewPatients"))


def cohort_attrition(tables: Tables, settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """Patients and accounts left after each selection step, for the cohort report.

    Steps: events, accounts, qualified, single_account, with_age. One
    aggregation over the per-patient summary gives the first four; the last
    counts qualified patients with a recorded age.
    """
    per_patient = events_per_patient(diagnosis_events(tables, settings))
    aged = tables["patient_dim"].where(F.col("AgeInYears").isNotNull()).select(
        "PatientKey", F.lit(True).alias("HasAge")
    )
    # PatientKey is unique in patient_dim, so the left join keeps one row per patient.
    per_patient = per_patient.join(aged, "PatientKey", "left")
    known = F.col("PatientKey").isNotNull()
    qualified = known & (F.col("Accounts") >= settings.min_accounts)
    single = known & (F.col("Accounts") == 1) & (F.col("EventRows") >= 2)
    counts = per_patient.agg(
        F.coalesce(F.sum("EventRows"), F.lit(0)).alias("events"),
        F.coalesce(F.sum("Accounts"), F.lit(0)).alias("accounts"),
        F.count(F.when(known, 1)).alias("patients"),
        F.count(F.when(qualified, 1)).alias("qualified"),
        F.count(F.when(single, 1)).alias("single_account"),
        F.count(F.when(qualified & F.col("HasAge"), 1)).alias("with_age"),
    )
    return counts.selectExpr(
        "stack(5,"
        " 'events', events, patients,"
        " 'accounts', accounts, patients,"
        " 'qualified', qualified, qualified,"
        " 'single_account', single_account, single_account,"
        " 'with_age', with_age, with_age) as (Step, Rows, Patients)"
    ).select("Step", F.col("Rows").cast("bigint"), F.col("Patients").cast("bigint"))


def cohort_size_per_code(tables: Tables, settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """For every code of the code system: accounts it codes in the window and patients it would qualify.

    Codes without accounts are listed with zeros.
    """
    s = settings
    terms = code_terms(tables, s.code_system)
    pairs = tables["diagnosis_bridge"].join(broadcast_if_small(terms), "DiagnosisKey").select(
        "DiagnosisComboKey", "Code"
    ).distinct()
    accounts = tables["billing_account_fact"].where(
        F.col("CodingDateKey").between(s.window_start, s.window_end) & F.col("DiagnosisComboKey").isNotNull()
    ).select("BillingAccountKey", "PatientKey", "DiagnosisComboKey")
    # Combination keys are distinct per code, so (Code, BillingAccountKey) rows are distinct here.
    hits = accounts.join(pairs, "DiagnosisComboKey")
    per_patient = hits.groupBy("Code", "PatientKey").agg(F.count(F.lit(1)).alias("n"))
    per_code = per_patient.groupBy("Code").agg(
        F.sum("n").alias("Accounts"),
        F.count(F.when(F.col("PatientKey").isNotNull() & (F.col("n") >= s.min_accounts), 1)).alias(
            "QualifiedPatients"
        ),
    )
    return terms.select("Code").distinct().join(per_code, "Code", "left").select(
        "Code",
        F.coalesce("Accounts", F.lit(0)).cast("bigint").alias("Accounts"),
        F.coalesce("QualifiedPatients", F.lit(0)).cast("bigint").alias("QualifiedPatients"),
    )


def account_code_lists(tables: Tables, settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """Per billing account, whatever its coding date, the sorted list of its codes in the code system."""
    terms = code_terms(tables, settings.code_system)
    pairs = tables["diagnosis_bridge"].join(broadcast_if_small(terms), "DiagnosisKey").select(
        "DiagnosisComboKey", "Code"
    )
    accounts = tables["billing_account_fact"].where(F.col("DiagnosisComboKey").isNotNull()).select(
        "BillingAccountKey", "PatientKey", "CodingDateKey", "DiagnosisComboKey"
    )
    joined = accounts.join(pairs, "DiagnosisComboKey")
    counts = joined.groupBy("BillingAccountKey", "PatientKey", "CodingDateKey", "Code").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.groupBy("BillingAccountKey", "PatientKey", "CodingDateKey").agg(
        sorted_join(F.collect_list(F.struct(F.col("Code").alias("value"), F.col("n")))).alias("Codes")
    )


def cohort_comorbidities(tables: Tables, settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """Per code of the code system: how many cohort patients and other billed patients have it, and their shares.

    Only accounts of known patients in the coding window count. A share of an
    empty group is NULL. Accounts are reduced to distinct (patient,
    combination) pairs before they meet the bridge, and the codes to distinct
    (patient, code) pairs before they are counted. A combination that codes
    very many patients is a skewed key of a join between two plain shuffles,
    which adaptive execution splits.
    """
    s = settings
    cohort = materialize(qualified_cohort(diagnosis_events(tables, s), s.min_accounts))
    billed = tables["billing_account_fact"].where(
        F.col("CodingDateKey").between(s.window_start, s.window_end) & F.col("PatientKey").isNotNull()
    )
    members = cohort.count()
    others = billed.select("PatientKey").distinct().count() - members
    combos = tables["diagnosis_bridge"].join(
        broadcast_if_small(code_terms(tables, s.code_system)), "DiagnosisKey"
    ).select("DiagnosisComboKey", "Code")
    coded = billed.where(F.col("DiagnosisComboKey").isNotNull()).select("PatientKey", "DiagnosisComboKey").distinct()
    patient_codes = coded.join(combos, "DiagnosisComboKey").select("PatientKey", "Code").distinct()
    tagged = patient_codes.join(cohort.withColumn("Member", F.lit(1)), "PatientKey", "left")
    counts = tagged.groupBy("Code").agg(
        F.count("Member").alias("CohortPatients"), F.count(F.when(F.col("Member").isNull(), 1)).alias("OtherPatients")
    )
    shares = counts.select(
        "*",
        F.try_divide(F.col("CohortPatients").cast("double"), F.lit(members)).alias("CohortShare"),
        F.try_divide(F.col("OtherPatients").cast("double"), F.lit(others)).alias("OtherShare"),
    )
    return shares.withColumn("ShareRatio", F.try_divide("CohortShare", "OtherShare"))


def code_variant_audit(tables: Tables, targets=("F41.0",)) -> DataFrame:
    """Terminology values equal to a target code only after cleanup, with the accounts they code.

    Cleanup removes white space and dots and upper-cases ASCII letters. The
    targets are a parameter list, so the join key table is tiny and broadcast.
    """
    spark = tables.spark
    target_df = spark.createDataFrame([(t,) for t in targets], "Code string").withColumn(
        "CleanCode", clean_code("Code")
    )
    term = tables["diagnosis_terminology_dim"].where(F.col("Value").isNotNull()).withColumn(
        "CleanCode", clean_code("Value")
    )
    variants = term.join(F.broadcast(target_df), "CleanCode").where(F.col("Value") != F.col("Code")).select(
        "Code", "Type", "Value", "DiagnosisKey"
    ).distinct()
    key_counts = variants.groupBy("Code", "Type", "Value").agg(F.count(F.lit(1)).alias("DiagnosisKeys"))
    combos = tables["diagnosis_bridge"].join(broadcast_if_small(variants), "DiagnosisKey").select(
        "Code", "Type", "Value", "DiagnosisComboKey"
    ).distinct()
    accounts = tables["billing_account_fact"].where(F.col("DiagnosisComboKey").isNotNull()).select(
        "BillingAccountKey", "DiagnosisComboKey"
    )
    hit = accounts.join(combos, "DiagnosisComboKey").select("Code", "Type", "Value", "BillingAccountKey").distinct()
    account_counts = hit.groupBy("Code", "Type", "Value").agg(F.count(F.lit(1)).alias("Accounts"))
    keys = ["Code", "Type", "Value"]
    joined = key_counts.join(account_counts, [key_counts[k].eqNullSafe(account_counts[k]) for k in keys], "left")
    return joined.select(
        *[key_counts[k] for k in keys],
        key_counts["DiagnosisKeys"],
        F.coalesce(account_counts["Accounts"], F.lit(0)).cast("bigint").alias("Accounts"),
    )
