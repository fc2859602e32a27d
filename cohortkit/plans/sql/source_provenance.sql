WITH kept_links AS (
  SELECT LOG_LNK_DDUP_REFIDS, LOG_LNK_SRC_TYPE_C AS kind, LOG_LNK_SRC_ORG_ID AS organisation
  FROM docs_rcvd_dedup_lnk
  WHERE LOG_LNK_DDUP_REFIDS IS NOT NULL AND LOG_LNK_DATA_TYPE_C IN (7)
),
prov AS (@_resolved_sources)
SELECT LOG_LNK_DDUP_REFIDS, SOURCEID, CAST(SOURCEIDTYPE AS INTEGER) AS SOURCEIDTYPE FROM prov
