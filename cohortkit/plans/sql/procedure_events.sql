SELECT PatientKey, ProcedureKey, ProcedureDateKey, ProcedureName,
       CASE WHEN ProcedureName ILIKE '%CT Chest%' THEN 'CT Chest' ELSE 'PFT' END AS Category
FROM procedure_fact
WHERE ProcedureDateKey < 20230228 AND (ProcedureName ILIKE '%CT Chest%' OR ProcedureName ILIKE '%Pulmonary Function%')
