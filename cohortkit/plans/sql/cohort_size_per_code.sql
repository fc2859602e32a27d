WITH codes AS (
  SELECT DISTINCT Value AS Code FROM diagnosis_terminology_dim WHERE Type = 'ICD-10-CM' AND Value IS NOT NULL
), hits AS (
  SELECT DISTINCT t.Value AS Code, b.BillingAccountKey, b.PatientKey
  FROM billing_account_fact b
  JOIN diagnosis_bridge r ON r.DiagnosisComboKey = b.DiagnosisComboKey
  JOIN diagnosis_terminology_dim t ON t.DiagnosisKey = r.DiagnosisKey
  WHERE t.Type = 'ICD-10-CM' AND t.Value IS NOT NULL
    AND b.CodingDateKey BETWEEN 20210328 AND 20230228
), per_patient AS (
  SELECT Code, PatientKey, COUNT(DISTINCT BillingAccountKey) AS n FROM hits GROUP BY Code, PatientKey
)
SELECT c.Code,
       CAST(COALESCE((SELECT COUNT(DISTINCT h.BillingAccountKey) FROM hits h WHERE h.Code = c.Code), 0) AS BIGINT) AS Accounts,
       CAST(COALESCE((SELECT COUNT(*) FROM per_patient p WHERE p.Code = c.Code AND p.PatientKey IS NOT NULL AND p.n >= 2), 0) AS BIGINT) AS QualifiedPatients
FROM codes c
