"""Documents tied together through shared readings.

Source resolution groups links by reading id alone, so a reading whose links
are filed in several documents can resolve differently when documents are
extracted in slices. Grouping documents into the connected components of
"shares a reading" shows where slices can be cut safely: a slice boundary that
never splits a component never splits a reading's links.

Two documents are tied when a vitals link in one names a reading that is a
line of the other, or when links in both name the same reading. A reading
shared by k documents would give k*(k-1)/2 document pairs; instead each
reading ties its documents to the least of them, k-1 edges, which gives the
same components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.components import connected_components
from cohortkit.plans.flowsheet import vitals_links
from cohortkit.settings import DEFAULT_FLOWSHEET, FlowsheetSettings

READING = "LOG_LNK_DDUP_REFIDS"


def reading_references(lines: DataFrame, links: DataFrame,
                       settings: FlowsheetSettings = DEFAULT_FLOWSHEET) -> DataFrame:
    """(reading id, document, named by a link) for every vitals link and every line with a reading id."""
    linked = vitals_links(links, settings.link_data_types).select(
        READING, "DOCUMENT_ID", F.lit(True).alias("ByLink"))
    lined = lines.where(F.col("VTL_REF_ID").isNotNull()).select(
        F.col("VTL_REF_ID").alias(READING), "DOCUMENT_ID", F.lit(False).alias("ByLink"))
    return linked.unionByName(lined)


def document_link_components(lines: DataFrame, links: DataFrame,
                             settings: FlowsheetSettings = DEFAULT_FLOWSHEET) -> DataFrame:
    """One row per document of the lines or the vitals links: DOCUMENT_ID and the least document id of its group.

    Per reading one hash aggregate finds the least document and whether any
    link names it (a line's document only counts for a named reading); one
    join on the reading id then ties every document of the reading to it.
    Reading ids are compared as exact text.
    """
    refs = reading_references(lines, links, settings)
    hubs = refs.groupBy(READING).agg(F.min("DOCUMENT_ID").alias("Hub"), F.bool_or("ByLink").alias("Named"))
    edges = refs.join(hubs.where(F.col("Named")), READING).select("Hub", "DOCUMENT_ID")
    nodes = lines.select("DOCUMENT_ID").unionByName(
        vitals_links(links, settings.link_data_types).select("DOCUMENT_ID"))
    return connected_components(nodes, "DOCUMENT_ID", edges, "Hub", "DOCUMENT_ID")
