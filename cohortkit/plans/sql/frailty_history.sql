SELECT PatientDurableKey, DateKey, DateValue, Value,
       CASE WHEN instr(Value, '(') > 0 THEN left(Value, instr(Value, '(') - 1) END AS Score,
       CASE WHEN instr(Value, ')') - instr(Value, '=') - 2 = 0 THEN ''
            WHEN instr(Value, ')') - instr(Value, '=') - 2 > 0
              THEN substring(Value, instr(Value, '=') + 2, instr(Value, ')') - instr(Value, '=') - 2) END AS Percentile
FROM patient_attribute_value_dim WHERE AttributeId = 'FRAILTY'
