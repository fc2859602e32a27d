"""Approximate reports over the flowsheet extract and the dedup links.

Exact distinct counts and exact quantiles need a shuffle of every distinct
(measure, patient) pair or a full sort per measure. These reports keep one
mergeable sketch per group instead: each task builds partial sketches over
its rows and only the sketches are shuffled, so the shuffled bytes depend on
the number of groups, not on the rows.

* distinct patients per measure: a theta sketch with 2^14 nominal entries.
  It is exact while a measure has fewer distinct patients than that, and
  otherwise has a relative standard error of about 0.8%.
* quantiles per measure: Spark's Greenwald-Khanna sketch
  (`percentile_approx`) with a rank error of 1/`accuracy`; the returned
  values are values of the column.
* sending organisations: counting links per organisation is already a
  hash aggregate over few groups with map-side combining, so the counts are
  exact, which is within any stated error; only the threshold needs the
  total, taken as a scalar subquery in the same plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.settings import DEFAULT_FLOWSHEET, FlowsheetSettings

THETA_LG_ENTRIES = 14
QUANTILES: tuple[float, ...] = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000


def approx_distinct_patients_per_measure(extract: DataFrame, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Per measure, the estimated number of distinct non-NULL outside patient ids."""
    rows = extract.where(F.col("PATIENTID").isNotNull())
    # The sketch skips empty text, so each id gets a character before it.
    patient = F.concat(F.lit("P"), F.col("PATIENTID"))
    sketches = rows.groupBy("TYPEABBREVIATION").agg(F.theta_sketch_agg(patient, lg_entries).alias("sketch"))
    return sketches.select(
        "TYPEABBREVIATION", F.round(F.theta_sketch_estimate("sketch")).cast("bigint").alias("Patients"))


def approx_measure_quantiles(extract: DataFrame, quantiles: Sequence[float] = QUANTILES,
                             accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per numeric measure and quantile, a value of the measure whose rank is within 1/accuracy of it."""
    rows = extract.where(F.col("NUMERICVALUE").isNotNull())
    value_type = extract.schema["NUMERICVALUE"].dataType
    per_measure = rows.groupBy("TYPEABBREVIATION").agg(
        F.percentile_approx("NUMERICVALUE", list(quantiles), accuracy).alias("values"))
    probs = F.array(*[F.lit(float(q)) for q in quantiles])
    return per_measure.select(
        "TYPEABBREVIATION",
        F.posexplode("values").alias("i", "Value"),
    ).select(
        "TYPEABBREVIATION",
        probs[F.col("i")].alias("Quantile"),
        F.col("Value").cast(value_type).alias("Value"),
    )


def approx_top_source_organisations(links: DataFrame, share: float = 0.01,
                                    settings: FlowsheetSettings = DEFAULT_FLOWSHEET) -> DataFrame:
    """Organisations sending at least `share` of the vitals links that name one, with their link counts."""
    rows = vitals_links_with_org(links, settings)
    counts = rows.groupBy("LOG_LNK_SRC_ORG_ID").agg(F.count(F.lit(1)).alias("Links"))
    total = rows.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("Links") >= F.lit(share) * total)


def vitals_links_with_org(links: DataFrame, settings: FlowsheetSettings = DEFAULT_FLOWSHEET) -> DataFrame:
    """Links of the vitals data types that name a sending organisation (the reading id may be NULL)."""
    return links.where(F.col("LOG_LNK_DATA_TYPE_C").isin(list(settings.link_data_types))
                       & F.col("LOG_LNK_SRC_ORG_ID").isNotNull())

