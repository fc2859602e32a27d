WITH ranked AS (
  SELECT PatientKey, DateKey, WeightInGrams, HeightInCentimeters, BodyMassIndex,
         ROW_NUMBER() OVER (PARTITION BY PatientKey ORDER BY DateKey DESC,
           WeightInGrams DESC NULLS LAST, HeightInCentimeters DESC NULLS LAST, BodyMassIndex DESC NULLS LAST) AS rn
  FROM encounter_fact WHERE DateKey <= 20230228
)
SELECT PatientKey, DateKey AS EncounterDateKey, WeightInGrams, HeightInCentimeters, BodyMassIndex,
       CAST(CAST(WeightInGrams AS DECIMAL(18,0)) * 0.001 AS DECIMAL(18,3)) AS WeightInKg
FROM ranked WHERE rn = 1
