SELECT 'billing_account_fact.PatientKey->patient_dim.PatientKey' AS Reference, COUNT(*) AS CheckedRows,
       COUNT(*) FILTER (WHERE PatientKey NOT IN (SELECT PatientKey FROM patient_dim WHERE PatientKey IS NOT NULL)) AS DanglingRows
FROM billing_account_fact WHERE PatientKey IS NOT NULL
UNION ALL
SELECT 'encounter_fact.PatientKey->patient_dim.PatientKey' AS Reference, COUNT(*) AS CheckedRows,
       COUNT(*) FILTER (WHERE PatientKey NOT IN (SELECT PatientKey FROM patient_dim WHERE PatientKey IS NOT NULL)) AS DanglingRows
FROM encounter_fact WHERE PatientKey IS NOT NULL
UNION ALL
SELECT 'medication_order_fact.PatientKey->patient_dim.PatientKey' AS Reference, COUNT(*) AS CheckedRows,
       COUNT(*) FILTER (WHERE PatientKey NOT IN (SELECT PatientKey FROM patient_dim WHERE PatientKey IS NOT NULL)) AS DanglingRows
FROM medication_order_fact WHERE PatientKey IS NOT NULL
UNION ALL
SELECT 'procedure_fact.PatientKey->patient_dim.PatientKey' AS Reference, COUNT(*) AS CheckedRows,
       COUNT(*) FILTER (WHERE PatientKey NOT IN (SELECT PatientKey FROM patient_dim WHERE PatientKey IS NOT NULL)) AS DanglingRows
FROM procedure_fact WHERE PatientKey IS NOT NULL
UNION ALL
SELECT 'patient_attribute_value_dim.PatientDurableKey->patient_dim.DurableKey' AS Reference, COUNT(*) AS CheckedRows,
       COUNT(*) FILTER (WHERE PatientDurableKey NOT IN (SELECT DurableKey FROM patient_dim WHERE DurableKey IS NOT NULL)) AS DanglingRows
FROM patient_attribute_value_dim WHERE PatientDurableKey IS NOT NULL
UNION ALL
SELECT 'patient_dim.AreaDeprivationIndexKey->area_deprivation_index_fact.AreaDeprivationIndexKey' AS Reference, COUNT(*) AS CheckedRows,
       COUNT(*) FILTER (WHERE AreaDeprivationIndexKey NOT IN (SELECT AreaDeprivationIndexKey FROM area_deprivation_index_fact WHERE AreaDeprivationIndexKey IS NOT NULL)) AS DanglingRows
FROM patient_dim WHERE AreaDeprivationIndexKey IS NOT NULL
UNION ALL
SELECT 'billing_account_fact.DiagnosisComboKey->diagnosis_bridge.DiagnosisComboKey' AS Reference, COUNT(*) AS CheckedRows,
       COUNT(*) FILTER (WHERE DiagnosisComboKey NOT IN (SELECT DiagnosisComboKey FROM diagnosis_bridge WHERE DiagnosisComboKey IS NOT NULL)) AS DanglingRows
FROM billing_account_fact WHERE DiagnosisComboKey IS NOT NULL
UNION ALL
SELECT 'diagnosis_bridge.DiagnosisKey->diagnosis_terminology_dim.DiagnosisKey' AS Reference, COUNT(*) AS CheckedRows,
       COUNT(*) FILTER (WHERE DiagnosisKey NOT IN (SELECT DiagnosisKey FROM diagnosis_terminology_dim WHERE DiagnosisKey IS NOT NULL)) AS DanglingRows
FROM diagnosis_bridge WHERE DiagnosisKey IS NOT NULL
UNION ALL
SELECT 'encounter_fact.PrimaryDiagnosisKey->diagnosis_terminology_dim.DiagnosisKey' AS Reference, COUNT(*) AS CheckedRows,
       COUNT(*) FILTER (WHERE PrimaryDiagnosisKey NOT IN (SELECT DiagnosisKey FROM diagnosis_terminology_dim WHERE DiagnosisKey IS NOT NULL)) AS DanglingRows
FROM encounter_fact WHERE PrimaryDiagnosisKey IS NOT NULL
UNION ALL
SELECT 'billing_account_fact.PrimaryEncounterKey->encounter_fact.EncounterKey' AS Reference, COUNT(*) AS CheckedRows,
       COUNT(*) FILTER (WHERE PrimaryEncounterKey NOT IN (SELECT EncounterKey FROM encounter_fact WHERE EncounterKey IS NOT NULL)) AS DanglingRows
FROM billing_account_fact WHERE PrimaryEncounterKey IS NOT NULL
UNION ALL
SELECT 'docs_rcvd_vtls.DOCUMENT_ID->docs_rcvd.DOCUMENT_ID' AS Reference, COUNT(*) AS CheckedRows,
       COUNT(*) FILTER (WHERE DOCUMENT_ID NOT IN (SELECT DOCUMENT_ID FROM docs_rcvd WHERE DOCUMENT_ID IS NOT NULL)) AS DanglingRows
FROM docs_rcvd_vtls WHERE DOCUMENT_ID IS NOT NULL
UNION ALL
SELECT 'docs_rcvd_dedup_lnk.LOG_LNK_DDUP_REFIDS->docs_rcvd_vtls.VTL_REF_ID' AS Reference, COUNT(*) AS CheckedRows,
       COUNT(*) FILTER (WHERE LOG_LNK_DDUP_REFIDS NOT IN (SELECT VTL_REF_ID FROM docs_rcvd_vtls WHERE VTL_REF_ID IS NOT NULL)) AS DanglingRows
FROM docs_rcvd_dedup_lnk WHERE LOG_LNK_DDUP_REFIDS IS NOT NULL
