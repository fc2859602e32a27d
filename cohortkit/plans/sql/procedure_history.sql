WITH m AS (
  SELECT PatientKey, ProcedureDateKey,
         CASE WHEN ProcedureName ILIKE '%CT Chest%' THEN 'CT Chest' ELSE 'PFT' END AS Category
  FROM procedure_fact
  WHERE ProcedureDateKey < 20230228 AND PatientKey IS NOT NULL
    AND (ProcedureName ILIKE '%CT Chest%' OR ProcedureName ILIKE '%Pulmonary Function%')
)
SELECT PatientKey,
       CASE WHEN bool_or(Category = 'CT Chest') THEN 'Y' ELSE 'N' END AS CTChestPerformed,
       MAX(CASE WHEN Category = 'CT Chest' THEN ProcedureDateKey END) AS CTChestDate,
       CASE WHEN bool_or(Category = 'PFT') THEN 'Y' ELSE 'N' END AS PFTPerformed,
       MAX(CASE WHEN Category = 'PFT' THEN ProcedureDateKey END) AS PFTDate
FROM m GROUP BY PatientKey
