WITH conv AS (
  SELECT DOCUMENT_ID, CONTACT_DATE_REAL, LINE, VTL_REF_ID, VTL_DATETIME,
         CAST(TRY_CAST(CAST((sign(CAST(VTL_BMI * 10000 AS HUGEINT)) * ((2 * abs(CAST(VTL_BMI * 10000 AS HUGEINT)) + 100) // (2 * 100))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS VARCHAR) AS BMI,
         CAST(TRY_CAST(CAST((sign(CAST(VTL_HEIGHT * 10000 AS HUGEINT)) * ((2 * abs(CAST(VTL_HEIGHT * 10000 AS HUGEINT)) + 254) // (2 * 254))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS VARCHAR) AS HEIGHT,
         CAST(TRY_CAST(CAST((sign(CAST(VTL_WEIGHT * 10000 AS HUGEINT) * 1000000) * ((2 * abs(CAST(VTL_WEIGHT * 10000 AS HUGEINT) * 1000000) + 2834952) // (2 * 2834952))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS VARCHAR) AS WEIGHT,
         CAST(TRY_CAST(CAST((sign(CAST(VTL_CIRCUM * 10000 AS HUGEINT)) * ((2 * abs(CAST(VTL_CIRCUM * 10000 AS HUGEINT)) + 254) // (2 * 254))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS VARCHAR) AS CIRCUMF,
         CAST(TRY_CAST(CAST(CAST(VTL_PULSE AS HUGEINT) * 100 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS VARCHAR) AS PULSE,
         CASE WHEN VTL_SYSTOLIC_BP IS NOT NULL AND VTL_DIASTOLIC_BP IS NOT NULL
                THEN CAST(VTL_SYSTOLIC_BP AS VARCHAR) || '/' || CAST(VTL_DIASTOLIC_BP AS VARCHAR)
              WHEN VTL_SYSTOLIC_BP IS NOT NULL OR VTL_DIASTOLIC_BP IS NOT NULL THEN '*Unspecified' END AS BP,
         CAST(TRY_CAST(CAST((sign((CAST(VTL_TEMP * 10000 AS HUGEINT) * 18 + 3200000)) * ((2 * abs((CAST(VTL_TEMP * 10000 AS HUGEINT) * 18 + 3200000)) + 1000) // (2 * 1000))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS VARCHAR) AS TEMP,
         CAST(TRY_CAST(CAST(CAST(VTL_RESP AS HUGEINT) * 100 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS VARCHAR) AS RESP,
         CAST(TRY_CAST(CAST(CAST(VTL_SPO2 AS HUGEINT) * 100 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS VARCHAR) AS SPO2
  FROM docs_rcvd_vtls
),
kept_links AS (
  SELECT LOG_LNK_DDUP_REFIDS, LOG_LNK_SRC_TYPE_C AS kind, LOG_LNK_SRC_ORG_ID AS organisation
  FROM docs_rcvd_dedup_lnk
  WHERE LOG_LNK_DDUP_REFIDS IS NOT NULL AND LOG_LNK_DATA_TYPE_C IN (7)
),
prov AS (@_resolved_sources),
status AS (
  SELECT c.DOCUMENT_ID, c.LINE, c.VTL_REF_ID, c.VTL_DATETIME, (CASE WHEN BMI IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN HEIGHT IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN WEIGHT IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN CIRCUMF IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN PULSE IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN BP IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN TEMP IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN RESP IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN SPO2 IS NOT NULL THEN 1 ELSE 0 END) AS Measures,
         CASE WHEN (CASE WHEN BMI IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN HEIGHT IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN WEIGHT IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN CIRCUMF IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN PULSE IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN BP IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN TEMP IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN RESP IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN SPO2 IS NOT NULL THEN 1 ELSE 0 END) = 0 THEN 'no measure'
              WHEN h.DOCUMENT_ID IS NULL THEN 'no header'
              WHEN h.TYPE_C IS NULL OR h.TYPE_C <> 51 THEN 'not vitals type'
              WHEN h.RECORD_STATE_C IS NOT NULL THEN 'not live'
              WHEN s.LOG_LNK_DDUP_REFIDS IS NULL THEN 'no source' END AS Reason
  FROM conv c
  LEFT JOIN docs_rcvd h ON h.DOCUMENT_ID = c.DOCUMENT_ID
  LEFT JOIN prov s ON s.LOG_LNK_DDUP_REFIDS = c.VTL_REF_ID AND s.SOURCEID IS NOT NULL
)
SELECT DOCUMENT_ID, COUNT(*) AS Lines, COUNT(DISTINCT VTL_REF_ID) AS Readings,
       CAST(SUM(Measures) AS BIGINT) AS Measures,
       CAST(SUM(CASE WHEN Reason IS NULL THEN Measures ELSE 0 END) AS BIGINT) AS Extracted,
       MIN(VTL_DATETIME) AS FirstTaken, MAX(VTL_DATETIME) AS LastTaken
FROM status GROUP BY DOCUMENT_ID
