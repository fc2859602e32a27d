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
)
SELECT DOCUMENT_ID, LINE, VTL_REF_ID, VTL_DATETIME,
       CAST(BMI AS DECIMAL(18,2)) AS BMI, CAST(HEIGHT AS DECIMAL(18,2)) AS HeightInches,
       CAST(WEIGHT AS DECIMAL(18,2)) AS WeightOunces, CAST(CIRCUMF AS DECIMAL(18,2)) AS CircumInches,
       CAST(TEMP AS DECIMAL(18,2)) AS TempFahrenheit, CAST(PULSE AS DECIMAL(18,2)) AS Pulse,
       CAST(RESP AS DECIMAL(18,2)) AS Resp, CAST(SPO2 AS DECIMAL(18,2)) AS SpO2, BP AS BloodPressure
FROM conv
