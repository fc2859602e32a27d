WITH entries AS (
  SELECT PatientDurableKey, DateValue, Value,
         TRY_CAST(trim(CASE WHEN instr(Value, '(') > 0 THEN left(Value, instr(Value, '(') - 1) END) AS DOUBLE) AS ScoreValue
  FROM patient_attribute_value_dim
  WHERE AttributeId = 'FRAILTY' AND DateValue IS NOT NULL
), scored AS (
  SELECT *,
         ROW_NUMBER() OVER (PARTITION BY PatientDurableKey ORDER BY DateValue, Value NULLS FIRST) AS up,
         ROW_NUMBER() OVER (PARTITION BY PatientDurableKey ORDER BY DateValue DESC, Value DESC NULLS LAST) AS down,
         COUNT(*) OVER (PARTITION BY PatientDurableKey) AS Entries
  FROM entries WHERE ScoreValue IS NOT NULL
)
SELECT f.PatientDurableKey, f.DateValue AS FirstDate, f.ScoreValue AS FirstScore,
       l.DateValue AS LatestDate, l.ScoreValue AS LatestScore, l.ScoreValue - f.ScoreValue AS Change,
       f.Entries
FROM scored f JOIN scored l ON l.PatientDurableKey = f.PatientDurableKey AND l.down = 1
WHERE f.up = 1
