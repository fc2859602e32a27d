WITH readings AS (
  SELECT VTL_REF_ID, MIN(VTL_DATETIME) AS taken, MIN(RECEIVED_DATETIME) AS arrived
  FROM docs_rcvd_vtls LEFT JOIN docs_rcvd_delivery USING (DOCUMENT_ID)
  WHERE VTL_REF_ID IS NOT NULL GROUP BY VTL_REF_ID HAVING MIN(VTL_DATETIME) IS NOT NULL
), waits AS (
  SELECT CAST(strftime(taken, '%Y%m') AS INT) AS TakenMonth,
         greatest(0, date_diff('month', date_trunc('month', taken), date_trunc('month', arrived))) AS waited, arrived IS NOT NULL AS came
  FROM readings
)
SELECT a.TakenMonth, CAST(a.waited AS INT) AS MonthsLater, a.n AS Arrived, t.n AS Readings,
       (SELECT COUNT(*) FROM waits w WHERE w.came AND w.TakenMonth = a.TakenMonth AND w.waited <= a.waited) / t.n AS ShareArrived
FROM (SELECT TakenMonth, waited, COUNT(*) AS n FROM waits WHERE came GROUP BY ALL) a
JOIN (SELECT TakenMonth, COUNT(*) AS n FROM waits GROUP BY ALL) t USING (TakenMonth)
