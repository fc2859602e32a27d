WITH people AS (SELECT PatientKey, DurableKey FROM patient_dim WHERE DurableKey IS NOT NULL),
facts AS (
  SELECT PatientKey, CodingDateKey AS k, 'diagnosis' AS Kind, Value AS Detail
  FROM (SELECT DISTINCT BillingAccountKey, PatientKey, CodingDateKey, t.Value FROM billing_account_fact
        JOIN diagnosis_bridge USING (DiagnosisComboKey) JOIN diagnosis_terminology_dim t USING (DiagnosisKey)
        WHERE t.Type = 'ICD-10-CM' AND t.Value IS NOT NULL)
  UNION ALL SELECT PatientKey, DateKey, 'visit', VisitType FROM (SELECT DISTINCT * FROM encounter_fact)
  UNION ALL SELECT PatientKey, OrderedDateKey, 'medication', GenericName FROM (SELECT DISTINCT * FROM medication_order_fact)
  UNION ALL SELECT PatientKey, ProcedureDateKey, 'procedure', ProcedureName FROM (SELECT DISTINCT * FROM procedure_fact)
), events AS (
  SELECT DurableKey, k, Kind, Detail, NULL AS Value FROM facts JOIN people USING (PatientKey)
  UNION ALL SELECT PatientDurableKey, DateKey, 'attribute', AttributeId, Value FROM (SELECT DISTINCT * FROM patient_attribute_value_dim)
  WHERE PatientDurableKey IN (SELECT DurableKey FROM people)
), dated AS (
  SELECT DurableKey, CAST(try_strptime(CAST(k AS VARCHAR), '%Y%m%d') AS DATE) AS EventDate, Kind, Detail, Value
  FROM events WHERE length(CAST(k AS VARCHAR)) = 8
), days AS (
  SELECT DurableKey, EventDate, date_diff('day', lag(EventDate) OVER (PARTITION BY DurableKey ORDER BY EventDate), EventDate) AS DaysSincePrevious
  FROM (SELECT DISTINCT DurableKey, EventDate FROM dated WHERE EventDate IS NOT NULL)
)
SELECT DurableKey, EventDate, Kind, Detail, Value, DaysSincePrevious FROM dated JOIN days USING (DurableKey, EventDate)
