"""The cohort and the frailty score kept current from streamed warehouse rows.

* The qualified cohort: billing accounts arrive as a stream and are joined to
  the (static, materialized) study code combinations. The state holds the
  distinct (patient, account) pairs among coded accounts and a per-patient
  account count; a patient is emitted when the count reaches the minimum.
  Counts only grow, so a qualified patient stays qualified, and accounts
  arriving out of coding-date order count like any other.
* The frailty score: attribute values arrive as a stream. The state per
  durable key is its best (date, text) pair under the batch job's order
  (newest date first, then text descending with NULL text last), so a late
  older entry never replaces a newer one. The text is split after the pick.

Both run in update mode into change tables keyed by the patient key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.plans.diagnoses import coded_accounts, study_combos
from cohortkit.plans.features import frailty_entries, split_frailty
from cohortkit.settings import DEFAULT_COHORT, CohortSettings
from cohortkit.sources.stores import materialize
from cohortkit.sources.tables import Tables, stream_table
from cohortkit.streaming.runner import current_rows, upsert_changes


def qualified_cohort_updates(accounts: DataFrame, combos: DataFrame,
                             settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """Streaming (PatientKey, Accounts) rows for patients that reached the account minimum."""
    events = coded_accounts(accounts, combos, settings).where(F.col("PatientKey").isNotNull())
    pairs = events.select("PatientKey", "BillingAccountKey").dropDuplicates(["PatientKey", "BillingAccountKey"])
    counts = pairs.groupBy("PatientKey").agg(F.count(F.lit(1)).alias("Accounts"))
    return counts.where(F.col("Accounts") >= settings.min_accounts)


def frailty_score_updates(values: DataFrame, settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """Streaming (PatientDurableKey, Score, Percentile) of the best frailty entry per durable key.

    Struct ordering compares the date, then the text, and orders a NULL text
    before any text, so `max` gives newest date, text descending, NULL last.
    """
    entries = frailty_entries(values, settings.frailty_attribute).where(F.col("DateValue").isNotNull())
    if settings.frailty_cutoff is not None:
        entries = entries.where(F.col("DateKey") <= settings.frailty_cutoff)
    best = entries.groupBy("PatientDurableKey").agg(F.max(F.struct("DateValue", "Value")).alias("best"))
    picked = best.select("PatientDurableKey", F.col("best.Value").alias("Value"))
    return split_frailty(picked, strict=settings.strict_frailty).select("PatientDurableKey", "Score", "Percentile")


def run_qualified_cohort(spark: SparkSession, root: str, location: str,
                         settings: CohortSettings = DEFAULT_COHORT, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream `billing_account_fact` under `root` into the cohort table at `location`; return it."""
    tables = Tables.open(spark, root)
    combos = materialize(study_combos(tables, settings))
    accounts = stream_table(spark, root, "billing_account_fact", max_files_per_trigger)
    updates = qualified_cohort_updates(accounts, combos, settings)
    upsert_changes(updates, f"{location}/table", f"{location}/checkpoint", trigger)
    return current_rows(spark, f"{location}/table", updates.schema, ["PatientKey"]).select("PatientKey")


def run_frailty_score(spark: SparkSession, root: str, location: str,
                      settings: CohortSettings = DEFAULT_COHORT, trigger: dict | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream `patient_attribute_value_dim` under `root` into the score table at `location`; return it."""
    values = stream_table(spark, root, "patient_attribute_value_dim", max_files_per_trigger)
    updates = frailty_score_updates(values, settings)
    upsert_changes(updates, f"{location}/table", f"{location}/checkpoint", trigger)
    return current_rows(spark, f"{location}/table", updates.schema, ["PatientDurableKey"])
