WITH patients AS (
  SELECT PatientKey, CASE WHEN regexp_full_match(trim(eFI_Score, ' '), '[0-9]+([.][0-9]+)?')
                          THEN CAST(trim(eFI_Score, ' ') AS DECIMAL(38,18)) END AS score
  FROM (@cohort_features_as_of)
), banded AS (
  SELECT PatientKey, CASE WHEN score <= 1 THEN CAST(floor(score * 10) / 10 AS DECIMAL(2,1)) END AS band FROM patients
), dated AS (
  SELECT PatientKey, AdmissionType, DischargeDisposition, CAST(try_strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) AS a,
         CAST(try_strptime(CAST(EndDateKey AS VARCHAR), '%Y%m%d') AS DATE) AS b
  FROM encounter_fact JOIN encounter_admission_fact USING (EncounterKey) WHERE length(CAST(DateKey AS VARCHAR)) = 8
), outcomes AS (
  SELECT PatientKey, MIN(CASE WHEN AdmissionType IN ('Urgent', 'Emergency') AND a BETWEEN DATE '2023-03-01' AND DATE '2024-02-29' THEN a END) AS ev,
         MIN(CASE WHEN DischargeDisposition = 'Expired' THEN greatest(a, b) END) AS died
  FROM dated WHERE a IS NOT NULL GROUP BY PatientKey
), followed AS (
  SELECT band, ev, died FROM banded LEFT JOIN outcomes USING (PatientKey) WHERE died IS NULL OR died >= DATE '2023-03-01'
), days AS (
  SELECT band, ev AS d, COUNT(*) AS n FROM followed WHERE ev IS NOT NULL AND (died IS NULL OR ev <= died) GROUP BY ALL
), rates AS (
  SELECT band, d, n, (SELECT COUNT(*) FROM followed f WHERE f.band IS NOT DISTINCT FROM days.band
                      AND (f.died IS NULL OR f.died >= d) AND (f.ev IS NULL OR f.ev >= d)) AS risk FROM days
)
SELECT band AS FrailtyBand, date_diff('day', DATE '2023-03-01', d) AS Day, risk AS AtRisk, n AS Events,
       product(1 - n / risk) OVER (PARTITION BY band ORDER BY d) AS ShareFree
FROM rates
