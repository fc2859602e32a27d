SELECT * FROM (
  SELECT PatientDurableKey, DateKey, Value,
         CASE WHEN Value IS NULL THEN 'null value'
              WHEN instr(Value, '(') = 0 THEN 'no bracket'
              WHEN instr(Value, ')') - instr(Value, '=') - 2 < 0 THEN 'bad percentile'
              WHEN instr(Value, ')') - instr(Value, '=') - 2 = 0 THEN 'empty percentile' END AS Reason
  FROM patient_attribute_value_dim WHERE AttributeId = 'FRAILTY'
) WHERE Reason IS NOT NULL
