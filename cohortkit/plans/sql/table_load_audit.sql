SELECT 'patient_dim' AS TableName, (SELECT COUNT(*) FROM patient_dim) AS RowCount,
       (SELECT COUNT(*) FROM patient_dim) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM patient_dim)) AS RepeatedRows,
       (SELECT COUNT(*) FROM patient_dim WHERE PatientKey IS NULL) AS NullKeyRows
UNION ALL
SELECT 'area_deprivation_index_fact' AS TableName, (SELECT COUNT(*) FROM area_deprivation_index_fact) AS RowCount,
       (SELECT COUNT(*) FROM area_deprivation_index_fact) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM area_deprivation_index_fact)) AS RepeatedRows,
       (SELECT COUNT(*) FROM area_deprivation_index_fact WHERE AreaDeprivationIndexKey IS NULL) AS NullKeyRows
UNION ALL
SELECT 'billing_account_fact' AS TableName, (SELECT COUNT(*) FROM billing_account_fact) AS RowCount,
       (SELECT COUNT(*) FROM billing_account_fact) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM billing_account_fact)) AS RepeatedRows,
       (SELECT COUNT(*) FROM billing_account_fact WHERE BillingAccountKey IS NULL) AS NullKeyRows
UNION ALL
SELECT 'diagnosis_bridge' AS TableName, (SELECT COUNT(*) FROM diagnosis_bridge) AS RowCount,
       (SELECT COUNT(*) FROM diagnosis_bridge) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM diagnosis_bridge)) AS RepeatedRows,
       (SELECT COUNT(*) FROM diagnosis_bridge WHERE DiagnosisComboKey IS NULL) AS NullKeyRows
UNION ALL
SELECT 'diagnosis_terminology_dim' AS TableName, (SELECT COUNT(*) FROM diagnosis_terminology_dim) AS RowCount,
       (SELECT COUNT(*) FROM diagnosis_terminology_dim) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM diagnosis_terminology_dim)) AS RepeatedRows,
       (SELECT COUNT(*) FROM diagnosis_terminology_dim WHERE DiagnosisKey IS NULL) AS NullKeyRows
UNION ALL
SELECT 'encounter_fact' AS TableName, (SELECT COUNT(*) FROM encounter_fact) AS RowCount,
       (SELECT COUNT(*) FROM encounter_fact) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM encounter_fact)) AS RepeatedRows,
       (SELECT COUNT(*) FROM encounter_fact WHERE EncounterKey IS NULL) AS NullKeyRows
UNION ALL
SELECT 'patient_attribute_value_dim' AS TableName, (SELECT COUNT(*) FROM patient_attribute_value_dim) AS RowCount,
       (SELECT COUNT(*) FROM patient_attribute_value_dim) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM patient_attribute_value_dim)) AS RepeatedRows,
       (SELECT COUNT(*) FROM patient_attribute_value_dim WHERE PatientDurableKey IS NULL) AS NullKeyRows
UNION ALL
SELECT 'medication_order_fact' AS TableName, (SELECT COUNT(*) FROM medication_order_fact) AS RowCount,
       (SELECT COUNT(*) FROM medication_order_fact) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM medication_order_fact)) AS RepeatedRows,
       (SELECT COUNT(*) FROM medication_order_fact WHERE PatientKey IS NULL) AS NullKeyRows
UNION ALL
SELECT 'procedure_fact' AS TableName, (SELECT COUNT(*) FROM procedure_fact) AS RowCount,
       (SELECT COUNT(*) FROM procedure_fact) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM procedure_fact)) AS RepeatedRows,
       (SELECT COUNT(*) FROM procedure_fact WHERE PatientKey IS NULL) AS NullKeyRows
UNION ALL
SELECT 'docs_rcvd' AS TableName, (SELECT COUNT(*) FROM docs_rcvd) AS RowCount,
       (SELECT COUNT(*) FROM docs_rcvd) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM docs_rcvd)) AS RepeatedRows,
       (SELECT COUNT(*) FROM docs_rcvd WHERE DOCUMENT_ID IS NULL) AS NullKeyRows
UNION ALL
SELECT 'docs_rcvd_vtls' AS TableName, (SELECT COUNT(*) FROM docs_rcvd_vtls) AS RowCount,
       (SELECT COUNT(*) FROM docs_rcvd_vtls) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM docs_rcvd_vtls)) AS RepeatedRows,
       (SELECT COUNT(*) FROM docs_rcvd_vtls WHERE DOCUMENT_ID IS NULL) AS NullKeyRows
UNION ALL
SELECT 'docs_rcvd_dedup_lnk' AS TableName, (SELECT COUNT(*) FROM docs_rcvd_dedup_lnk) AS RowCount,
       (SELECT COUNT(*) FROM docs_rcvd_dedup_lnk) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM docs_rcvd_dedup_lnk)) AS RepeatedRows,
       (SELECT COUNT(*) FROM docs_rcvd_dedup_lnk WHERE DOCUMENT_ID IS NULL) AS NullKeyRows
