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
long AS (
  SELECT DOCUMENT_ID, CONTACT_DATE_REAL, LINE, VTL_REF_ID, VTL_DATETIME, 'BMI' AS TYPEABBREVIATION, BMI AS VALUE FROM conv WHERE BMI IS NOT NULL
  UNION ALL
  SELECT DOCUMENT_ID, CONTACT_DATE_REAL, LINE, VTL_REF_ID, VTL_DATETIME, 'HEIGHT' AS TYPEABBREVIATION, HEIGHT AS VALUE FROM conv WHERE HEIGHT IS NOT NULL
  UNION ALL
  SELECT DOCUMENT_ID, CONTACT_DATE_REAL, LINE, VTL_REF_ID, VTL_DATETIME, 'WEIGHT' AS TYPEABBREVIATION, WEIGHT AS VALUE FROM conv WHERE WEIGHT IS NOT NULL
  UNION ALL
  SELECT DOCUMENT_ID, CONTACT_DATE_REAL, LINE, VTL_REF_ID, VTL_DATETIME, 'CIRCUMF' AS TYPEABBREVIATION, CIRCUMF AS VALUE FROM conv WHERE CIRCUMF IS NOT NULL
  UNION ALL
  SELECT DOCUMENT_ID, CONTACT_DATE_REAL, LINE, VTL_REF_ID, VTL_DATETIME, 'PULSE' AS TYPEABBREVIATION, PULSE AS VALUE FROM conv WHERE PULSE IS NOT NULL
  UNION ALL
  SELECT DOCUMENT_ID, CONTACT_DATE_REAL, LINE, VTL_REF_ID, VTL_DATETIME, 'BP' AS TYPEABBREVIATION, BP AS VALUE FROM conv WHERE BP IS NOT NULL
  UNION ALL
  SELECT DOCUMENT_ID, CONTACT_DATE_REAL, LINE, VTL_REF_ID, VTL_DATETIME, 'TEMP' AS TYPEABBREVIATION, TEMP AS VALUE FROM conv WHERE TEMP IS NOT NULL
  UNION ALL
  SELECT DOCUMENT_ID, CONTACT_DATE_REAL, LINE, VTL_REF_ID, VTL_DATETIME, 'RESP' AS TYPEABBREVIATION, RESP AS VALUE FROM conv WHERE RESP IS NOT NULL
  UNION ALL
  SELECT DOCUMENT_ID, CONTACT_DATE_REAL, LINE, VTL_REF_ID, VTL_DATETIME, 'SPO2' AS TYPEABBREVIATION, SPO2 AS VALUE FROM conv WHERE SPO2 IS NOT NULL
)
SELECT CAST(VTL_DATETIME AS DATE) AS TakenDay, TYPEABBREVIATION, COUNT(*) AS Rows
FROM long
GROUP BY CAST(VTL_DATETIME AS DATE), TYPEABBREVIATION
