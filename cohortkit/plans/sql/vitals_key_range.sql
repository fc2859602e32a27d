WITH bound AS (
  SELECT DOCUMENT_ID AS upper FROM (
    SELECT DOCUMENT_ID, ROW_NUMBER() OVER (ORDER BY DOCUMENT_ID) AS k, COUNT(*) OVER () AS n
    FROM (SELECT DISTINCT DOCUMENT_ID FROM docs_rcvd_vtls WHERE DOCUMENT_ID IS NOT NULL)
  ) WHERE k = CAST(ceil(n / 2.0) AS BIGINT)
)
SELECT * FROM docs_rcvd_vtls WHERE DOCUMENT_ID > 0 AND DOCUMENT_ID <= (SELECT upper FROM bound)
