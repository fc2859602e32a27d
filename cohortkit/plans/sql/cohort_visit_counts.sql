WITH ev AS (
  SELECT b.BillingAccountKey, b.PatientKey
  FROM billing_account_fact b
  JOIN diagnosis_bridge r ON r.DiagnosisComboKey = b.DiagnosisComboKey
  JOIN diagnosis_terminology_dim t ON t.DiagnosisKey = r.DiagnosisKey
  WHERE t.Type = 'ICD-10-CM' AND t.Value = 'F41.0'
    AND b.CodingDateKey BETWEEN 20210328 AND 20230228
), cohort AS (
  SELECT PatientKey FROM ev WHERE PatientKey IS NOT NULL
  GROUP BY PatientKey HAVING COUNT(DISTINCT BillingAccountKey) >= 2
)
, visits AS (
SELECT e.PatientKey, e.DateKey, e.PrimaryDiagnosisKey, e.EncounterKey, e.VisitType, e.EndDateKey
FROM encounter_fact e
WHERE e.PatientKey IN (SELECT PatientKey FROM cohort)
  AND e.DateKey BETWEEN 20230301 AND 20240229 AND e.VisitType IS NOT NULL
)
SELECT PatientKey, VisitType, COUNT(*) AS Visits, MIN(DateKey) AS FirstDateKey, MAX(DateKey) AS LastDateKey
FROM visits GROUP BY PatientKey, VisitType
