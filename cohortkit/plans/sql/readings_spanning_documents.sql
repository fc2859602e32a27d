SELECT LOG_LNK_DDUP_REFIDS, COUNT(DISTINCT DOCUMENT_ID) AS Documents, MIN(DOCUMENT_ID) AS MinDocumentId,
       MAX(DOCUMENT_ID) AS MaxDocumentId
FROM docs_rcvd_dedup_lnk
WHERE LOG_LNK_DDUP_REFIDS IS NOT NULL AND LOG_LNK_DATA_TYPE_C = 7
GROUP BY LOG_LNK_DDUP_REFIDS HAVING COUNT(DISTINCT DOCUMENT_ID) >= 2
