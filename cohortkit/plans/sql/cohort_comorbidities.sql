WITH coded AS (
  SELECT DISTINCT b.BillingAccountKey, b.PatientKey, t.Value AS Code
  FROM billing_account_fact b
  LEFT JOIN diagnosis_bridge r ON r.DiagnosisComboKey = b.DiagnosisComboKey
  LEFT JOIN diagnosis_terminology_dim t ON t.DiagnosisKey = r.DiagnosisKey AND t.Type = 'ICD-10-CM'
  WHERE b.PatientKey IS NOT NULL AND b.CodingDateKey BETWEEN 20210328 AND 20230228
), patients AS (
  SELECT PatientKey, COUNT(DISTINCT BillingAccountKey) FILTER (WHERE Code = 'F41.0') >= 2 AS member
  FROM coded GROUP BY PatientKey
), totals AS (
  SELECT COUNT(*) FILTER (WHERE member) AS members, COUNT(*) FILTER (WHERE NOT member) AS others FROM patients
), counts AS (
  SELECT c.Code, COUNT(DISTINCT c.PatientKey) FILTER (WHERE p.member) AS CohortPatients,
         COUNT(DISTINCT c.PatientKey) FILTER (WHERE NOT p.member) AS OtherPatients
  FROM coded c JOIN patients p USING (PatientKey) WHERE c.Code IS NOT NULL GROUP BY c.Code
), shares AS (
  SELECT counts.*, CohortPatients / NULLIF(members, 0) AS CohortShare, OtherPatients / NULLIF(others, 0) AS OtherShare
  FROM counts, totals
)
SELECT *, CohortShare / NULLIF(OtherShare, 0) AS ShareRatio FROM shares
