SELECT b.BillingAccountKey, b.PatientKey, b.PrimaryEncounterKey, b.CodingDateKey, t.Value AS ICD_Code
FROM billing_account_fact b
JOIN diagnosis_bridge r ON r.DiagnosisComboKey = b.DiagnosisComboKey
JOIN diagnosis_terminology_dim t ON t.DiagnosisKey = r.DiagnosisKey
WHERE t.Type = 'ICD-10-CM' AND t.Value = 'F41.0'
  AND b.CodingDateKey BETWEEN 20210328 AND 20230228
