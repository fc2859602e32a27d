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
vitals AS (
  WITH ranked AS (
    SELECT PatientKey, DateKey, WeightInGrams, HeightInCentimeters, BodyMassIndex,
           ROW_NUMBER() OVER (PARTITION BY PatientKey ORDER BY DateKey DESC,
             WeightInGrams DESC NULLS LAST, HeightInCentimeters DESC NULLS LAST, BodyMassIndex DESC NULLS LAST) AS rn
    FROM encounter_fact WHERE DateKey <= 20230228
  )
  SELECT PatientKey, DateKey AS EncounterDateKey, WeightInGrams, HeightInCentimeters, BodyMassIndex,
         CAST(CAST(WeightInGrams AS DECIMAL(18,0)) * 0.001 AS DECIMAL(18,3)) AS WeightInKg
  FROM ranked WHERE rn = 1
)
SELECT c.PatientKey, v.EncounterDateKey, v.WeightInGrams, v.HeightInCentimeters, v.BodyMassIndex, v.WeightInKg
FROM cohort c LEFT JOIN vitals v ON v.PatientKey = c.PatientKey
