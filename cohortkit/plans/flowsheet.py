"""Received vital-sign documents turned into flowsheet measurement rows.

A document has a header (`docs_rcvd`), wide vital-sign lines with nine measures
each (`docs_rcvd_vtls`) and dedup links naming the sources a reading came from
(`docs_rcvd_dedup_lnk`). Extraction converts each measure to display units as
two-decimal text, keeps lines of live vitals documents, resolves one source per
reading from its links, and emits one row per present measure.

Plan shape: the wide lines are joined to the live headers (on DOCUMENT_ID) and
to the resolved sources (on the reading id) before they are unpivoted, so the
shuffles move one wide row instead of up to nine narrow ones. Source
resolution is a single hash aggregate per reading with map-side combining. A
bulk document holding a large share of all lines is a skewed join key; the
join is a many-to-one join, which adaptive execution splits across tasks.
A document-id slice is applied to every input, where it reaches the Parquet
scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.units import (
    blood_pressure,
    celsius_to_fahrenheit,
    cm_to_inches,
    fixed_text,
    kg_to_ounces,
    strict_measure,
)
from cohortkit.operators.aggregates import all_match, count_where
from cohortkit.operators.latest import latest_per_group
from cohortkit.operators.reshape import unpivot_present
from cohortkit.settings import DEFAULT_FLOWSHEET, FlowsheetSettings
from cohortkit.sources.ranges import key_range_scan
from cohortkit.sources.stores import materialize
from cohortkit.sources.tables import Tables

# Flowsheet row id of each measure.
FLOWSHEET_ROW_IDS: dict[str, str] = {
    "BMI": "1570001000",
    "BP": "5",
    "HEIGHT": "11",
    "WEIGHT": "14",
    "CIRCUMF": "16",
    "PULSE": "8",
    "TEMP": "6",
    "RESP": "9",
    "SPO2": "10",
}

# Source id text and source id type of the resolved provenance outcomes.
SOURCE_ALL_400 = "1|3"
SOURCE_SEVERAL_ORGS = "1|2|multiple"
SOURCE_ONE_ORG_PREFIX = "1|2|"
SOURCE_NO_ORG = "1|2"
INCOMPLETE_BP = "*Unspecified"

LINE_KEYS = ["DOCUMENT_ID", "CONTACT_DATE_REAL", "LINE", "VTL_REF_ID", "VTL_DATETIME"]


# ---------------------------------------------------------------- measures

def converted_measures() -> list[tuple[str, Column, Column]]:
    """(name, decimal(18,2) value or NULL, display text) of the nine measures of a line.

    BMI, pulse, respiration and SpO2 are cast strictly (overflow fails the
    job); height, weight, circumference and temperature are converted and cast
    leniently (overflow gives NULL, so no row). Blood pressure is text only.
    """
    numeric = [
        ("BMI", strict_measure("VTL_BMI")),
        ("HEIGHT", cm_to_inches("VTL_HEIGHT")),
        ("WEIGHT", kg_to_ounces("VTL_WEIGHT")),
        ("CIRCUMF", cm_to_inches("VTL_CIRCUM")),
        ("PULSE", strict_measure("VTL_PULSE")),
        ("TEMP", celsius_to_fahrenheit("VTL_TEMP")),
        ("RESP", strict_measure("VTL_RESP")),
        ("SPO2", strict_measure("VTL_SPO2")),
    ]
    out = [(name, value, fixed_text(value)) for name, value in numeric]
    bp = blood_pressure("VTL_SYSTOLIC_BP", "VTL_DIASTOLIC_BP")
    out.insert(5, ("BP", F.lit(None).cast("decimal(18,2)"), bp))
    return out


def measure_count() -> Column:
    """How many flowsheet rows a line gives (its present measures)."""
    present = [F.when(text.isNotNull(), 1).otherwise(0) for _, _, text in converted_measures()]
    total = present[0]
    for p in present[1:]:
        total = total + p
    return total


def normalize_vitals(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One text row per present measure of each line, units converted, two decimals.

    `keep` names extra columns to carry through (used after joins).
    """
    ids = [
        F.col("DOCUMENT_ID").alias("NUMERICBASEID"),
        F.col("CONTACT_DATE_REAL").cast("string").alias("CONTACTDATEREAL"),
        F.col("LINE"),
        F.col("VTL_REF_ID").alias("REFID"),
        F.col("VTL_DATETIME").alias("TAKENDATE"),
    ]
    extra = [F.col(c) for c in (keep or [])]
    measures = [(name, text) for name, _, text in converted_measures()]
    staged = lines.select(*ids, *extra, *[text.alias(name) for name, text in measures])
    id_names = ["NUMERICBASEID", "CONTACTDATEREAL", "LINE", "REFID", "TAKENDATE", *(keep or [])]
    return unpivot_present(staged, id_names, [(name, F.col(name)) for name, _ in measures],
                           "TYPEABBREVIATION", "VALUE")


def converted_vitals_wide(lines: DataFrame) -> DataFrame:
    """Each line with its measures in display units as decimal(18,2) columns, one per measure."""
    values = {name: value for name, value, _ in converted_measures()}
    return lines.select(
        "DOCUMENT_ID", "LINE", "VTL_REF_ID", "VTL_DATETIME",
        values["BMI"].alias("BMI"),
        values["HEIGHT"].alias("HeightInches"),
        values["WEIGHT"].alias("WeightOunces"),
        values["CIRCUMF"].alias("CircumInches"),
        values["TEMP"].alias("TempFahrenheit"),
        values["PULSE"].alias("Pulse"),
        values["RESP"].alias("Resp"),
        values["SPO2"].alias("SpO2"),
        blood_pressure("VTL_SYSTOLIC_BP", "VTL_DIASTOLIC_BP").alias("BloodPressure"),
    )


def implausible(weight_max_kg=500, temp_max_c=45, temp_min_c=25) -> dict[str, Column]:
    """Measure -> whether its stored value lies outside a plausible range (strict bounds, NULL for no value)."""
    return {
        "WEIGHT": F.col("VTL_WEIGHT") > weight_max_kg,
        "TEMP": (F.col("VTL_TEMP") > temp_max_c) | (F.col("VTL_TEMP") < temp_min_c),
    }


def implausible_vitals(lines: DataFrame, weight_max_kg=500, temp_max_c=45, temp_min_c=25) -> DataFrame:
    """Weights and temperatures outside a plausible range, one row per flag."""
    outside = implausible(weight_max_kg, temp_max_c, temp_min_c)
    checks = F.array(*[
        F.when(test, F.struct(F.lit(measure).alias("Measure"), F.col(f"VTL_{measure}").alias("RawValue")))
        for measure, test in outside.items()
    ])
    flagged = lines.where(outside["WEIGHT"] | outside["TEMP"]).select("DOCUMENT_ID", "LINE", "VTL_REF_ID", F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("f"))
    return flagged.select("DOCUMENT_ID", "LINE", "VTL_REF_ID", "f.Measure", "f.RawValue")


# ---------------------------------------------------------------- headers and links

def live_headers(headers: DataFrame, settings: FlowsheetSettings = DEFAULT_FLOWSHEET) -> DataFrame:
    """Headers of live vitals documents: the vitals type and no record state."""
    return headers.where(
        (F.col("TYPE_C") == settings.vitals_document_type) & F.col("RECORD_STATE_C").isNull()
    ).select("DOCUMENT_ID", "PAT_ID")


def live_vitals_lines(lines: DataFrame, headers: DataFrame,
                      settings: FlowsheetSettings = DEFAULT_FLOWSHEET) -> DataFrame:
    """Lines of live vitals documents with the outside patient id."""
    return lines.select(*LINE_KEYS).join(live_headers(headers, settings), "DOCUMENT_ID").select(
        *LINE_KEYS, "PAT_ID"
    )


def vitals_links(links: DataFrame, data_types=DEFAULT_FLOWSHEET.link_data_types) -> DataFrame:
    """Links of the requested data types that name a reading."""
    return links.where(
        F.col("LOG_LNK_DDUP_REFIDS").isNotNull() & F.col("LOG_LNK_DATA_TYPE_C").isin(list(data_types))
    )


def source_provenance(links: DataFrame, data_types=DEFAULT_FLOWSHEET.link_data_types,
                      lower: int | None = None, upper: int | None = None, by=()) -> DataFrame:
    """One source id and source id type per reading, from its links (optionally one slice's links).

    First rule that holds: every link from source type 400 -> '1|3', 1; every
    source type unknown -> NULL, NULL; several organisations -> '1|2|multiple', 0;
    one organisation -> '1|2|<org>', 0; none -> '1|2', 1. Organisations count
    from every link of the reading, whatever its source type. Columns named in
    `by` (such as a slice number) are grouped on too and kept.
    """
    rows = key_range_scan(vitals_links(links, data_types), "DOCUMENT_ID", lower, upper)
    grouped = rows.groupBy(*by, "LOG_LNK_DDUP_REFIDS").agg(
        all_match(F.col("LOG_LNK_SRC_TYPE_C") == 400).alias("all400"),
        F.count("LOG_LNK_SRC_TYPE_C").alias("typed"),
        F.min("LOG_LNK_SRC_ORG_ID").alias("org_min"),
        F.max("LOG_LNK_SRC_ORG_ID").alias("org_max"),
    )
    sender = F.when(F.col("org_min") == F.col("org_max"), F.concat(F.lit(SOURCE_ONE_ORG_PREFIX), F.col("org_min").cast("string")))
    outside = F.when(F.col("org_min").isNull(), F.lit(SOURCE_NO_ORG)).otherwise(F.coalesce(sender, F.lit(SOURCE_SEVERAL_ORGS)))
    source = F.when(F.col("all400"), F.lit(SOURCE_ALL_400)).when(F.col("typed") > 0, outside)
    # Sources that name a sending organisation are type 0, the others type 1.
    unnamed = source.isin(SOURCE_ALL_400, SOURCE_NO_ORG).cast("int")
    return grouped.select(*by, "LOG_LNK_DDUP_REFIDS", source.alias("SOURCEID"), unnamed.alias("SOURCEIDTYPE"))


def readings_spanning_documents(links: DataFrame, data_types=DEFAULT_FLOWSHEET.link_data_types) -> DataFrame:
    """Readings whose links are filed in two or more documents."""
    per_doc = vitals_links(links, data_types).groupBy("LOG_LNK_DDUP_REFIDS", "DOCUMENT_ID").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_reading = per_doc.groupBy("LOG_LNK_DDUP_REFIDS").agg(
        F.count(F.lit(1)).alias("Documents"),
        F.min("DOCUMENT_ID").alias("MinDocumentId"),
        F.max("DOCUMENT_ID").alias("MaxDocumentId"),
    )
    return per_reading.where(F.col("Documents") >= 2)


# ---------------------------------------------------------------- extraction

def _row_id(type_col: Column) -> Column:
    expr = None
    for name, row_id in FLOWSHEET_ROW_IDS.items():
        cond = type_col == name
        expr = F.when(cond, F.lit(row_id)) if expr is None else expr.when(cond, F.lit(row_id))
    return expr


def flowsheet_rows(measured: DataFrame, settings: FlowsheetSettings = DEFAULT_FLOWSHEET,
                   keep: list[str] | None = None) -> DataFrame:
    """Final flowsheet columns from normalized rows carrying PAT_ID, SOURCEID and SOURCEIDTYPE."""
    t = F.col("TYPEABBREVIATION")
    return measured.select(
        F.col("NUMERICBASEID").cast("decimal(18,0)").alias("NUMERICBASEID"),
        "CONTACTDATEREAL",
        "LINE",
        "TYPEABBREVIATION",
        F.col("PAT_ID").alias("PATIENTID"),
        "TAKENDATE",
        "SOURCEID",
        "SOURCEIDTYPE",
        F.when(t.isNotNull(), F.lit(settings.row_id_type_label)).otherwise(F.lit("NotApplicable"))
        .alias("FLOWSHEETROWIDTYPE"),
        _row_id(t).alias("FLOWSHEETROWID"),
        "VALUE",
        F.when(t != "BP", F.col("VALUE").cast("decimal(18,2)")).alias("NUMERICVALUE"),
        F.when(F.col("VALUE") == INCOMPLETE_BP, F.lit("Incomplete")).otherwise(F.lit("")).alias("COMMENT"),
        *(keep or []),
    )


def sliced_inputs(tables: Tables, settings: FlowsheetSettings) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Lines, headers and links restricted to the settings' document-id slice."""
    lo, hi = settings.lower, settings.upper
    return (
        key_range_scan(tables["docs_rcvd_vtls"], "DOCUMENT_ID", lo, hi),
        key_range_scan(tables["docs_rcvd"], "DOCUMENT_ID", lo, hi),
        key_range_scan(tables["docs_rcvd_dedup_lnk"], "DOCUMENT_ID", lo, hi),
    )


def extract_lines(lines: DataFrame, headers: DataFrame, links: DataFrame,
                  settings: FlowsheetSettings = DEFAULT_FLOWSHEET) -> DataFrame:
    """Flowsheet rows from already sliced (or streamed) lines, headers and links."""
    return extract_with(lines, live_headers(headers, settings), resolved_sources(links, settings), settings)


def resolved_sources(links: DataFrame, settings: FlowsheetSettings = DEFAULT_FLOWSHEET, by=()) -> DataFrame:
    """Readings with a known source: source_provenance without the NULL outcome."""
    return source_provenance(links, settings.link_data_types, by=by).where(F.col("SOURCEID").isNotNull())


def extract_with(lines: DataFrame, live: DataFrame, sources: DataFrame,
                 settings: FlowsheetSettings = DEFAULT_FLOWSHEET, by=()) -> DataFrame:
    """Flowsheet rows from lines (a table or a stream), live headers and resolved sources.

    The wide lines are joined before they are unpivoted, so each join moves
    one row per line rather than one per measure. Columns named in `by` are
    join keys of the sources too and are kept in the output.
    """
    sources = sources.withColumnRenamed("LOG_LNK_DDUP_REFIDS", "VTL_REF_ID")
    wide = lines.join(live, "DOCUMENT_ID").join(sources, [*by, "VTL_REF_ID"])
    measured = normalize_vitals(wide, keep=["PAT_ID", "SOURCEID", "SOURCEIDTYPE", *by])
    return flowsheet_rows(measured, settings, keep=list(by))


def flowsheet_extract(tables: Tables, settings: FlowsheetSettings = DEFAULT_FLOWSHEET) -> DataFrame:
    """Unit-converted, source-attributed measurement rows of live vitals documents.

    With `settings.lower`/`upper` set, only lines and links of that document-id
    slice are used, so a reading whose links span slices may resolve
    differently than in the unsliced run.
    """
    lines, headers, links = sliced_inputs(tables, settings)
    return extract_lines(lines, headers, links, settings)


# ---------------------------------------------------------------- line audit

def line_status(tables: Tables, settings: FlowsheetSettings = DEFAULT_FLOWSHEET) -> DataFrame:
    """Every line with its measure count and the first reason it gives no flowsheet row (NULL if it does)."""
    lines, headers, links = sliced_inputs(tables, settings)
    heads = headers.select("DOCUMENT_ID", "TYPE_C", "RECORD_STATE_C", F.lit(True).alias("HasHeader"))
    sources = source_provenance(links, settings.link_data_types).where(F.col("SOURCEID").isNotNull()).select(
        F.col("LOG_LNK_DDUP_REFIDS").alias("VTL_REF_ID"), F.lit(True).alias("HasSource")
    )
    headed = lines.withColumn("Measures", measure_count()).join(heads, "DOCUMENT_ID", "left")
    # Lines without a reading id have no source; sent to the join they would all meet in one task.
    identified = F.col("VTL_REF_ID").isNotNull()
    joined = headed.where(identified).join(materialize(sources), "VTL_REF_ID", "left").unionByName(
        headed.where(~identified).withColumn("HasSource", F.lit(None).cast("boolean")))
    reason = (
        F.when(F.col("Measures") == 0, F.lit("no measure"))
        .when(F.col("HasHeader").isNull(), F.lit("no header"))
        .when(F.col("TYPE_C").isNull() | (F.col("TYPE_C") != settings.vitals_document_type),
              F.lit("not vitals type"))
        .when(F.col("RECORD_STATE_C").isNotNull(), F.lit("not live"))
        .when(F.col("HasSource").isNull(), F.lit("no source"))
    )
    return joined.withColumn("Reason", reason)


def dropped_vitals_lines(tables: Tables, settings: FlowsheetSettings = DEFAULT_FLOWSHEET) -> DataFrame:
    """Lines that give no flowsheet row, with the first reason."""
    return line_status(tables, settings).where(F.col("Reason").isNotNull()).select(
        "DOCUMENT_ID", "LINE", "VTL_REF_ID", "Reason"
    )


def document_measure_counts(tables: Tables, settings: FlowsheetSettings = DEFAULT_FLOWSHEET) -> DataFrame:
    """Per document: lines, distinct readings, measures, extracted rows and the span of reading times.

    Aggregated per (document, reading) first, so the distinct reading count and
    the totals of a bulk document are combined map-side.
    """
    status = line_status(tables, settings)
    per_reading = status.groupBy("DOCUMENT_ID", "VTL_REF_ID").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.sum("Measures").alias("Measures"),
        F.sum(F.when(F.col("Reason").isNull(), F.col("Measures")).otherwise(0)).alias("Extracted"),
        F.min("VTL_DATETIME").alias("FirstTaken"),
        F.max("VTL_DATETIME").alias("LastTaken"),
    )
    return per_reading.groupBy("DOCUMENT_ID").agg(
        F.sum("Lines").alias("Lines"),
        F.count("VTL_REF_ID").alias("Readings"),
        F.sum("Measures").cast("bigint").alias("Measures"),
        F.sum("Extracted").cast("bigint").alias("Extracted"),
        F.min("FirstTaken").alias("FirstTaken"),
        F.max("LastTaken").alias("LastTaken"),
    )


def stale_readings(lines: DataFrame, gap_days: int = 365) -> DataFrame:
    """Lines taken more than `gap_days` whole days before the latest line of their document.

    The per-document latest time is a hash aggregate joined back on the
    document id (many-to-one), rather than a window that would place a bulk
    document's lines in one task. It is checkpointed, so that adaptive
    execution can split the partition of such a document.
    """
    latest = materialize(lines.groupBy("DOCUMENT_ID").agg(F.max("VTL_DATETIME").alias("Latest")).where(
        F.col("Latest").isNotNull()
    ))
    timed = lines.where(F.col("VTL_DATETIME").isNotNull()).select("DOCUMENT_ID", "LINE", "VTL_REF_ID", "VTL_DATETIME")
    joined = timed.join(latest, "DOCUMENT_ID").where(
        F.col("VTL_DATETIME") < F.col("Latest") - F.make_interval(days=F.lit(gap_days))
    )
    days = F.extract(F.lit("DAY"), F.col("Latest") - F.col("VTL_DATETIME")).cast("int")
    return joined.select("DOCUMENT_ID", "LINE", "VTL_REF_ID", "VTL_DATETIME", "Latest", days.alias("DaysBefore"))


# ---------------------------------------------------------------- reports over the extract

def measure_value_profile(extract: DataFrame) -> DataFrame:
    """Per measure: rows, distinct patients, incomplete blood pressures, numeric range."""
    per_patient = extract.groupBy("TYPEABBREVIATION", "PATIENTID").agg(
        F.count(F.lit(1)).alias("n"),
        count_where(F.col("COMMENT") == "Incomplete").alias("inc"),
        F.min("NUMERICVALUE").alias("lo"),
        F.max("NUMERICVALUE").alias("hi"),
    )
    return per_patient.groupBy("TYPEABBREVIATION").agg(
        F.sum("n").alias("Rows"),
        F.count("PATIENTID").alias("Patients"),
        F.sum("inc").alias("Incomplete"),
        F.min("lo").alias("MinValue"),
        F.max("hi").alias("MaxValue"),
    )


def measures_by_source(extract: DataFrame) -> DataFrame:
    """Per resolved source and measure: rows and distinct documents."""
    per_doc = extract.groupBy("SOURCEID", "TYPEABBREVIATION", "NUMERICBASEID").agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("SOURCEID", "TYPEABBREVIATION").agg(
        F.sum("n").alias("Rows"), F.count(F.lit(1)).alias("Documents")
    )


def patient_measure_history(extract: DataFrame) -> DataFrame:
    """Per outside patient and measure: rows and the first and last reading times."""
    return extract.where(F.col("PATIENTID").isNotNull()).groupBy("PATIENTID", "TYPEABBREVIATION").agg(
        F.count(F.lit(1)).alias("Readings"),
        F.min("TAKENDATE").alias("FirstTaken"),
        F.max("TAKENDATE").alias("LastTaken"),
    )


LATEST_MEASURE_ORDER = ["TAKENDATE", "NUMERICBASEID", "LINE", "VALUE"]


def latest_measure_per_patient(extract: DataFrame) -> DataFrame:
    """Each outside patient's most recent row of each measure."""
    rows = extract.where(F.col("PATIENTID").isNotNull() & F.col("TAKENDATE").isNotNull())
    latest = latest_per_group(rows, ["PATIENTID", "TYPEABBREVIATION"], LATEST_MEASURE_ORDER)
    return latest.select("PATIENTID", "TYPEABBREVIATION", "TAKENDATE", "VALUE", "NUMERICVALUE")


# ---------------------------------------------------------------- daily vitals

def plausible_lines(lines: DataFrame) -> DataFrame:
    """The lines with every implausible weight and temperature set to NULL."""
    return lines.withColumns({
        f"VTL_{measure}": F.when(~F.coalesce(test, F.lit(False)), F.col(f"VTL_{measure}"))
        for measure, test in implausible().items()
    })


def patient_daily_vitals(tables: Tables, settings: FlowsheetSettings = DEFAULT_FLOWSHEET) -> DataFrame:
    """Per outside patient and day taken: readings and the median of each vital sign.

    Implausible weights and temperatures, incomplete blood pressures and
    repeats of a row are left out; a sign without values that day is NULL. The
    exact median is kept as counts per distinct value and combined map-side,
    so a patient with very many readings is never gathered row by row.
    """
    rows = flowsheet_extract(tables.with_frame("docs_rcvd_vtls", plausible_lines(tables["docs_rcvd_vtls"])), settings)
    rows = rows.where(
        F.col("PATIENTID").isNotNull() & F.col("TAKENDATE").isNotNull() & (F.col("COMMENT") != "Incomplete")
    )
    # The columns left out here follow from the ones that are compared.
    kept = rows.select("NUMERICBASEID", "CONTACTDATEREAL", "LINE", "TYPEABBREVIATION", "PATIENTID", "TAKENDATE",
                       "SOURCEID", "VALUE").distinct()
    sign = F.col("TYPEABBREVIATION")

    def median(measure: str, value: Column, name: str | None = None) -> Column:
        return F.median(F.when(sign == measure, value.cast("double"))).alias(name or measure)

    number, halves = F.col("VALUE"), F.split("VALUE", "/")
    return kept.groupBy("PATIENTID", F.to_date("TAKENDATE").alias("TakenDay")).agg(
        F.count(F.lit(1)).alias("Readings"),
        *[median(m, number) for m in ("BMI", "HEIGHT", "WEIGHT", "CIRCUMF", "PULSE")],
        median("BP", halves[0], "SYSTOLIC"),
        median("BP", F.get(halves, 1), "DIASTOLIC"),
        *[median(m, number) for m in ("TEMP", "RESP", "SPO2")],
    )
