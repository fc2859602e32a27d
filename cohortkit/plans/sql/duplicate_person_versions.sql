WITH cohort AS (
  WITH ev AS (
    SELECT b.BillingAccountKey, b.PatientKey
    FROM billing_account_fact b
    JOIN diagnosis_bridge r ON r.DiagnosisComboKey = b.DiagnosisComboKey
    JOIN diagnosis_terminology_dim t ON t.DiagnosisKey = r.DiagnosisKey
    WHERE t.Type = 'ICD-10-CM' AND t.Value = 'F41.0'
      AND b.CodingDateKey BETWEEN 20210328 AND 20230228
  )
  SELECT PatientKey FROM ev WHERE PatientKey IS NOT NULL
  GROUP BY PatientKey HAVING COUNT(DISTINCT BillingAccountKey) >= 2
),
versions AS (
  SELECT DISTINCT DurableKey, PatientKey FROM patient_dim WHERE DurableKey IS NOT NULL
),
shared AS (
  SELECT DurableKey FROM patient_dim WHERE DurableKey IS NOT NULL GROUP BY DurableKey HAVING COUNT(*) >= 2
)
SELECT s.DurableKey,
       (SELECT COUNT(*) FROM patient_dim p WHERE p.DurableKey = s.DurableKey) AS Versions,
       string_agg(CAST(v.PatientKey AS VARCHAR), ',' ORDER BY v.PatientKey) AS PatientKeys,
       COUNT(c.PatientKey) AS InCohort
FROM shared s
JOIN versions v ON v.DurableKey = s.DurableKey
LEFT JOIN cohort c ON c.PatientKey = v.PatientKey
GROUP BY s.DurableKey
