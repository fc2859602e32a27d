"""Declared schemas of the clinical warehouse and received-document tables.

Every table is read with the schema declared here. A Parquet file whose column
names or types differ is rejected rather than silently coerced, because a
changed type upstream (say an integer date key arriving as text) would
otherwise change join and comparison semantics without any error.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Spark DDL of each table, in the column order of the stored files.
TABLE_DDL: dict[str, str] = {
    "patient_dim": (
        "PatientKey bigint, DurableKey bigint, PrimaryMRN string, AgeInYears int, "
        "BirthDate date, Sex string, Ethnicity string, FirstRace string, SecondRace string, "
        "ThirdRace string, FourthRace string, FifthRace string, MultiRacial int, "
        "HighestLevelOfEducation string, SmokingStatus string, AreaDeprivationIndexKey bigint"
    ),
    "area_deprivation_index_fact": (
        "AreaDeprivationIndexKey bigint, NationalPercentileRank int, StateDecileRank int"
    ),
    "billing_account_fact": (
        "BillingAccountKey bigint, PatientKey bigint, PrimaryEncounterKey bigint, "
        "CodingDateKey int, DiagnosisComboKey bigint"
    ),
    "diagnosis_bridge": "DiagnosisComboKey bigint, DiagnosisKey bigint",
    "diagnosis_terminology_dim": "DiagnosisKey bigint, Type string, Value string",
    "encounter_fact": (
        "EncounterKey bigint, PatientKey bigint, DateKey int, EndDateKey int, "
        "PrimaryDiagnosisKey bigint, VisitTypeKey bigint, VisitType string, WeightInGrams int, "
        "HeightInCentimeters decimal(18,2), BodyMassIndex decimal(18,2)"
    ),
    "patient_attribute_value_dim": (
        "PatientDurableKey bigint, AttributeKey bigint, AttributeId string, DateKey int, "
        "DateValue date, Value string"
    ),
    "medication_order_fact": (
        "PatientKey bigint, MedicationKey bigint, OrderedDateKey int, GenericName string, "
        "Route string"
    ),
    "procedure_fact": (
        "PatientKey bigint, ProcedureKey bigint, ProcedureDateKey int, ProcedureName string"
    ),
    "docs_rcvd": "DOCUMENT_ID bigint, PAT_ID string, TYPE_C int, RECORD_STATE_C int",
    "docs_rcvd_vtls": (
        "DOCUMENT_ID bigint, CONTACT_DATE_REAL decimal(9,2), LINE int, VTL_REF_ID string, "
        "VTL_DATETIME timestamp_ntz, VTL_BMI decimal(18,4), VTL_HEIGHT decimal(18,4), "
        "VTL_WEIGHT decimal(18,4), VTL_CIRCUM decimal(18,4), VTL_PULSE int, "
        "VTL_SYSTOLIC_BP int, VTL_DIASTOLIC_BP int, VTL_TEMP decimal(18,4), VTL_RESP int, "
        "VTL_SPO2 int"
    ),
    "docs_rcvd_dedup_lnk": (
        "DOCUMENT_ID bigint, LOG_LNK_DDUP_REFIDS string, LOG_LNK_DATA_TYPE_C int, "
        "LOG_LNK_SRC_TYPE_C int, LOG_LNK_SRC_ORG_ID bigint"
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_DDL)

# Tables that only single jobs need. They are neither published nor audited with the others.
FURTHER_DDL: dict[str, str] = {
    "encounter_admission_fact": "EncounterKey bigint, DepartmentName string, AdmissionType string, DischargeDisposition string",
    "docs_rcvd_delivery": "DOCUMENT_ID bigint, RECEIVED_DATETIME timestamp_ntz, SRC_ORG_ID bigint",
}


def table_schema(name: str) -> StructType:
    """The declared StructType of a table (every column nullable)."""
    try:
        ddl = (TABLE_DDL | FURTHER_DDL)[name]
    except KeyError:
        raise KeyError(f"unknown table {name!r}; known tables: {', '.join(TABLE_NAMES)}") from None
    return StructType.fromDDL(ddl)
