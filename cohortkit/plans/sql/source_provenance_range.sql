WITH bound AS (
  SELECT DOCUMENT_ID AS upper FROM (
    SELECT DOCUMENT_ID, ROW_NUMBER() OVER (ORDER BY DOCUMENT_ID) AS k, COUNT(*) OVER () AS n
    FROM (SELECT DISTINCT DOCUMENT_ID FROM docs_rcvd_dedup_lnk WHERE DOCUMENT_ID IS NOT NULL)
  ) WHERE k = CAST(ceil(n / 2.0) AS BIGINT)
),
kept_links AS (
  SELECT LOG_LNK_DDUP_REFIDS, LOG_LNK_SRC_TYPE_C AS kind, LOG_LNK_SRC_ORG_ID AS organisation
  FROM docs_rcvd_dedup_lnk
  WHERE LOG_LNK_DDUP_REFIDS IS NOT NULL AND LOG_LNK_DATA_TYPE_C IN (7) AND DOCUMENT_ID > 0 AND DOCUMENT_ID <= (SELECT upper FROM bound)
),
prov AS (@_resolved_sources)
SELECT LOG_LNK_DDUP_REFIDS, SOURCEID, CAST(SOURCEIDTYPE AS INTEGER) AS SOURCEIDTYPE FROM prov
