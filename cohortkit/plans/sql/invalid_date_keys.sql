WITH keys AS (
  SELECT 'billing_account_fact.CodingDateKey' AS ColumnName, CodingDateKey AS DateKey FROM billing_account_fact
  UNION ALL SELECT 'encounter_fact.DateKey', DateKey FROM encounter_fact
  UNION ALL SELECT 'encounter_fact.EndDateKey', EndDateKey FROM encounter_fact
  UNION ALL SELECT 'patient_attribute_value_dim.DateKey', DateKey FROM patient_attribute_value_dim
  UNION ALL SELECT 'medication_order_fact.OrderedDateKey', OrderedDateKey FROM medication_order_fact
  UNION ALL SELECT 'procedure_fact.ProcedureDateKey', ProcedureDateKey FROM procedure_fact
)
SELECT ColumnName, DateKey, COUNT(*) AS Rows FROM keys
WHERE DateKey IS NOT NULL
  AND (DateKey NOT BETWEEN 10000101 AND 99991231
       OR try_strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') IS NULL
       OR strftime(try_strptime(CAST(DateKey AS VARCHAR), '%Y%m%d'), '%Y%m%d') <> CAST(DateKey AS VARCHAR))
GROUP BY ColumnName, DateKey
