WITH m AS (
  SELECT PatientKey, ProcedureKey, ProcedureDateKey, ProcedureName,
         CASE WHEN ProcedureName ILIKE '%CT Chest%' THEN 'CT Chest' ELSE 'PFT' END AS Category
  FROM procedure_fact
  WHERE ProcedureDateKey < 20230228 AND PatientKey IS NOT NULL
    AND (ProcedureName ILIKE '%CT Chest%' OR ProcedureName ILIKE '%Pulmonary Function%')
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY PatientKey, Category
                               ORDER BY ProcedureDateKey DESC, ProcedureKey DESC, ProcedureName DESC) AS rn
  FROM m
)
SELECT PatientKey, Category, ProcedureDateKey, ProcedureKey, ProcedureName FROM ranked WHERE rn = 1
