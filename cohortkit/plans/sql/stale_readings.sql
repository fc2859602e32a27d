WITH latest AS (
  SELECT DOCUMENT_ID, MAX(VTL_DATETIME) AS Latest FROM docs_rcvd_vtls GROUP BY DOCUMENT_ID
)
SELECT v.DOCUMENT_ID, v.LINE, v.VTL_REF_ID, v.VTL_DATETIME, l.Latest,
       CAST((epoch_us(l.Latest) - epoch_us(v.VTL_DATETIME)) // 86400000000 AS INTEGER) AS DaysBefore
FROM docs_rcvd_vtls v JOIN latest l ON l.DOCUMENT_ID = v.DOCUMENT_ID
WHERE v.VTL_DATETIME < l.Latest - INTERVAL 365 DAY
