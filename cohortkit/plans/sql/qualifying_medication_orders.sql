WITH q AS (
  SELECT * FROM medication_order_fact
  WHERE OrderedDateKey < 20230228 AND Route IS NOT NULL AND NOT (Route ILIKE '%nasal%')
), classes AS (
  SELECT PatientKey, MedicationKey, OrderedDateKey, GenericName, Route, 'LAMA' AS Class FROM q WHERE GenericName ILIKE '%tiotropium%'
  UNION ALL
  SELECT PatientKey, MedicationKey, OrderedDateKey, GenericName, Route, 'LABA' FROM q WHERE GenericName ILIKE '%salmeterol%'
  UNION ALL
  SELECT PatientKey, MedicationKey, OrderedDateKey, GenericName, Route, 'ICS' FROM q WHERE GenericName ILIKE '%budesonide%'
  UNION ALL
  SELECT PatientKey, MedicationKey, OrderedDateKey, GenericName, Route, NULL FROM q
  WHERE NOT COALESCE(GenericName ILIKE '%tiotropium%' OR GenericName ILIKE '%salmeterol%' OR GenericName ILIKE '%budesonide%', false)
)
SELECT * FROM classes
