WITH docs_rcvd_vtls AS (
  SELECT * REPLACE (CASE WHEN VTL_WEIGHT > 500 THEN NULL ELSE VTL_WEIGHT END AS VTL_WEIGHT,
                    CASE WHEN VTL_TEMP > 45 OR VTL_TEMP < 25 THEN NULL ELSE VTL_TEMP END AS VTL_TEMP)
  FROM docs_rcvd_vtls
), kept AS (
  SELECT DISTINCT * FROM (@flowsheet_extract)
  WHERE PATIENTID IS NOT NULL AND TAKENDATE IS NOT NULL AND COMMENT <> 'Incomplete'
), measured AS (
  SELECT PATIENTID, CAST(TAKENDATE AS DATE) AS TakenDay, TYPEABBREVIATION AS kind, CAST(NUMERICVALUE AS DOUBLE) AS number,
         CASE WHEN TYPEABBREVIATION = 'BP' THEN CAST(split_part(VALUE, '/', 1) AS DOUBLE) END AS upper_bp,
         CASE WHEN TYPEABBREVIATION = 'BP' THEN CAST(split_part(VALUE, '/', 2) AS DOUBLE) END AS lower_bp
  FROM kept
)
SELECT PATIENTID, TakenDay, COUNT(*) AS Readings,
       median(number) FILTER (WHERE kind = 'BMI') AS BMI, median(number) FILTER (WHERE kind = 'HEIGHT') AS HEIGHT,
       median(number) FILTER (WHERE kind = 'WEIGHT') AS WEIGHT, median(number) FILTER (WHERE kind = 'CIRCUMF') AS CIRCUMF,
       median(number) FILTER (WHERE kind = 'PULSE') AS PULSE, median(upper_bp) AS SYSTOLIC, median(lower_bp) AS DIASTOLIC,
       median(number) FILTER (WHERE kind = 'TEMP') AS TEMP, median(number) FILTER (WHERE kind = 'RESP') AS RESP,
       median(number) FILTER (WHERE kind = 'SPO2') AS SPO2
FROM measured GROUP BY PATIENTID, TakenDay
