SELECT b.BillingAccountKey, b.PatientKey, b.CodingDateKey,
       string_agg(t.Value, ', ' ORDER BY t.Value) AS Codes
FROM billing_account_fact b
JOIN diagnosis_bridge r ON r.DiagnosisComboKey = b.DiagnosisComboKey
JOIN diagnosis_terminology_dim t ON t.DiagnosisKey = r.DiagnosisKey
WHERE t.Type = 'ICD-10-CM' AND t.Value IS NOT NULL
GROUP BY b.BillingAccountKey, b.PatientKey, b.CodingDateKey
