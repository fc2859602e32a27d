WITH ranked AS (
  SELECT PatientDurableKey, Value,
         ROW_NUMBER() OVER (PARTITION BY PatientDurableKey ORDER BY DateValue DESC, Value DESC NULLS LAST) AS rn
  FROM patient_attribute_value_dim
  WHERE AttributeId = 'FRAILTY' AND DateValue IS NOT NULL
), pos AS (
  SELECT PatientDurableKey, Value, instr(Value, '(') AS p, instr(Value, '=') AS e, instr(Value, ')') AS c
  FROM ranked WHERE rn = 1
)
SELECT PatientDurableKey,
       CASE WHEN p > 0 THEN left(Value, p - 1) END AS Score,
       CASE WHEN c - e - 2 = 0 THEN '' WHEN c - e - 2 > 0 THEN substring(Value, e + 2, c - e - 2) END AS Percentile
FROM pos
