WITH ev AS (
  SELECT b.PatientKey, b.CodingDateKey
  FROM billing_account_fact b
  JOIN diagnosis_bridge r ON r.DiagnosisComboKey = b.DiagnosisComboKey
  JOIN diagnosis_terminology_dim t ON t.DiagnosisKey = r.DiagnosisKey
  WHERE t.Type = 'ICD-10-CM' AND t.Value = 'F41.0'
    AND b.CodingDateKey BETWEEN 20210328 AND 20230228
), firsts AS (
  SELECT PatientKey, MIN(CodingDateKey) AS d FROM ev WHERE PatientKey IS NOT NULL GROUP BY PatientKey
)
SELECT CAST(d // 100 AS INTEGER) AS Month, COUNT(*) AS NewPatients FROM firsts GROUP BY 1
