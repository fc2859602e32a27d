WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY PatientKey ORDER BY DateKey DESC,
           WeightInGrams DESC NULLS LAST, HeightInCentimeters DESC NULLS LAST, BodyMassIndex DESC NULLS LAST,
           EncounterKey DESC) AS Recency
  FROM encounter_fact WHERE PatientKey IS NOT NULL AND DateKey <= 20230228
)
SELECT PatientKey, CAST(Recency AS INTEGER) AS Recency, EncounterKey, DateKey, VisitType, WeightInGrams,
       HeightInCentimeters, BodyMassIndex
FROM ranked WHERE Recency <= 3
