"""Data-quality audits of the source tables.

Each audit is one or a few aggregations per table, unioned into a small
report. They read whole tables but shuffle only partial aggregates or key
columns: repeated rows are counted with a group-by over all columns (map-side
combined), references with an anti join against the distinct parent keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.dates import is_valid_date_key
from cohortkit.sources.schemas import TABLE_NAMES
from cohortkit.sources.tables import Tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def table_load_audit(tables: Tables, names=TABLE_NAMES) -> DataFrame:
    """Per table: rows read, exactly repeated rows and rows with a NULL first column.

    Tables are read with their declared schema; a stored schema that differs
    fails the run when the table is opened. NULLs compare equal when rows
    are grouped, so two all-NULL rows are one repeat.
    """
    reports = []
    for name in names:
        df = tables[name]
        first = df.columns[0]
        groups = df.groupBy(*df.columns).agg(
            F.count(F.lit(1)).alias("n"),
            F.max(F.when(F.col(first).isNull(), 1).otherwise(0)).alias("null_key"),
        )
        reports.append(groups.agg(
            F.lit(name).alias("TableName"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("RowCount"),
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("RepeatedRows"),
            F.coalesce(F.sum(F.when(F.col("null_key") == 1, F.col("n"))), F.lit(0)).cast("bigint").alias("NullKeyRows"),
        ))
    return _union(reports)


# Foreign-key references checked by the dangling-reference audit: child table,
# child column, parent table, parent column.
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("billing_account_fact", "PatientKey", "patient_dim", "PatientKey"),
    ("encounter_fact", "PatientKey", "patient_dim", "PatientKey"),
    ("medication_order_fact", "PatientKey", "patient_dim", "PatientKey"),
    ("procedure_fact", "PatientKey", "patient_dim", "PatientKey"),
    ("patient_attribute_value_dim", "PatientDurableKey", "patient_dim", "DurableKey"),
    ("patient_dim", "AreaDeprivationIndexKey", "area_deprivation_index_fact", "AreaDeprivationIndexKey"),
    ("billing_account_fact", "DiagnosisComboKey", "diagnosis_bridge", "DiagnosisComboKey"),
    ("diagnosis_bridge", "DiagnosisKey", "diagnosis_terminology_dim", "DiagnosisKey"),
    ("encounter_fact", "PrimaryDiagnosisKey", "diagnosis_terminology_dim", "DiagnosisKey"),
    ("billing_account_fact", "PrimaryEncounterKey", "encounter_fact", "EncounterKey"),
    ("docs_rcvd_vtls", "DOCUMENT_ID", "docs_rcvd", "DOCUMENT_ID"),
    ("docs_rcvd_dedup_lnk", "LOG_LNK_DDUP_REFIDS", "docs_rcvd_vtls", "VTL_REF_ID"),
)


def dangling_references(tables: Tables, references=REFERENCES) -> DataFrame:
    """Per reference: child rows with a non-NULL key, and those whose key no parent row has.

    The child keys are first counted per distinct value (map-side combined),
    so the join with the distinct parent keys shuffles one row per distinct
    key, not one per child row.
    """
    reports = []
    for child, ccol, parent, pcol in references:
        keys = tables[child].where(F.col(ccol).isNotNull()).groupBy(F.col(ccol).alias("k")).agg(
            F.count(F.lit(1)).alias("n")
        )
        parents = tables[parent].select(F.col(pcol).alias("k")).where(F.col("k").isNotNull()).distinct()
        marked = keys.join(parents.withColumn("found", F.lit(True)), "k", "left")
        reports.append(marked.agg(
            F.lit(f"{child}.{ccol}->{parent}.{pcol}").alias("Reference"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("CheckedRows"),
            F.coalesce(F.sum(F.when(F.col("found").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("DanglingRows"),
        ))
    return _union(reports)


# Integer date-key columns checked for impossible dates: table and column.
DATE_KEY_COLUMNS: tuple[tuple[str, str], ...] = (
    ("billing_account_fact", "CodingDateKey"),
    ("encounter_fact", "DateKey"),
    ("encounter_fact", "EndDateKey"),
    ("patient_attribute_value_dim", "DateKey"),
    ("medication_order_fact", "OrderedDateKey"),
    ("procedure_fact", "ProcedureDateKey"),
)


def invalid_date_keys(tables: Tables, columns=DATE_KEY_COLUMNS) -> DataFrame:
    """Per checked column and invalid key value: how many rows carry it."""
    reports = []
    for table, column in columns:
        bad = tables[table].where(~is_valid_date_key(column)).groupBy(F.col(column).alias("DateKey")).agg(
            F.count(F.lit(1)).alias("Rows")
        )
        reports.append(bad.select(F.lit(f"{table}.{column}").alias("ColumnName"), "DateKey", "Rows"))
    return _union(reports)
