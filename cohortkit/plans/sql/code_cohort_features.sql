WITH ev AS (
  SELECT b.BillingAccountKey, b.PatientKey, b.CodingDateKey, t.Value AS ICD_Code
  FROM billing_account_fact b
  JOIN diagnosis_bridge r ON r.DiagnosisComboKey = b.DiagnosisComboKey
  JOIN diagnosis_terminology_dim t ON t.DiagnosisKey = r.DiagnosisKey
  WHERE t.Type = 'ICD-10-CM' AND t.Value IN ('F41.0', 'F41.1')
    AND b.CodingDateKey BETWEEN 20210328 AND 20230228
), summary AS (
  SELECT PatientKey, MIN(CodingDateKey) AS FirstBillingDate,
         string_agg(ICD_Code, ', ' ORDER BY ICD_Code) AS ICD_Codes
  FROM ev WHERE PatientKey IS NOT NULL
  GROUP BY PatientKey HAVING COUNT(DISTINCT BillingAccountKey) >= 2
), vitals AS (
  SELECT PatientKey, WeightInGrams, HeightInCentimeters, BodyMassIndex,
         ROW_NUMBER() OVER (PARTITION BY PatientKey ORDER BY DateKey DESC,
           WeightInGrams DESC NULLS LAST, HeightInCentimeters DESC NULLS LAST, BodyMassIndex DESC NULLS LAST) AS rn
  FROM encounter_fact WHERE DateKey <= 20230228
), adi AS (
  SELECT p.PatientKey, a.NationalPercentileRank, a.StateDecileRank
  FROM patient_dim p JOIN area_deprivation_index_fact a ON a.AreaDeprivationIndexKey = p.AreaDeprivationIndexKey
), efi_ranked AS (
  SELECT PatientDurableKey, Value,
         ROW_NUMBER() OVER (PARTITION BY PatientDurableKey ORDER BY DateValue DESC, Value DESC NULLS LAST) AS rn
  FROM patient_attribute_value_dim WHERE AttributeId = 'FRAILTY' AND DateValue IS NOT NULL
), efi AS (
  SELECT PatientDurableKey,
         CASE WHEN instr(Value, '(') > 0 THEN left(Value, instr(Value, '(') - 1) END AS Score,
         CASE WHEN instr(Value, ')') - instr(Value, '=') - 2 = 0 THEN ''
              WHEN instr(Value, ')') - instr(Value, '=') - 2 > 0
                THEN substring(Value, instr(Value, '=') + 2, instr(Value, ')') - instr(Value, '=') - 2) END AS Percentile
  FROM efi_ranked WHERE rn = 1
), meds AS (
  SELECT PatientKey,
         CASE WHEN bool_or(COALESCE(GenericName ILIKE '%tiotropium%', false)) THEN 'Y' ELSE 'N' END AS LAMA,
         CASE WHEN bool_or(COALESCE(GenericName ILIKE '%salmeterol%', false)) THEN 'Y' ELSE 'N' END AS LABA,
         CASE WHEN bool_or(COALESCE(GenericName ILIKE '%budesonide%', false)) THEN 'Y' ELSE 'N' END AS ICS
  FROM medication_order_fact
  WHERE OrderedDateKey < 20230228 AND Route IS NOT NULL AND NOT (Route ILIKE '%nasal%') AND PatientKey IS NOT NULL
  GROUP BY PatientKey
), procs AS (
  SELECT PatientKey,
         CASE WHEN bool_or(Category = 'CT Chest') THEN 'Y' ELSE 'N' END AS CTChestPerformed,
         MAX(CASE WHEN Category = 'CT Chest' THEN ProcedureDateKey END) AS CTChestDate,
         CASE WHEN bool_or(Category = 'PFT') THEN 'Y' ELSE 'N' END AS PFTPerformed,
         MAX(CASE WHEN Category = 'PFT' THEN ProcedureDateKey END) AS PFTDate
  FROM (
    SELECT PatientKey, ProcedureDateKey,
           CASE WHEN ProcedureName ILIKE '%CT Chest%' THEN 'CT Chest' ELSE 'PFT' END AS Category
    FROM procedure_fact
    WHERE ProcedureDateKey < 20230228 AND PatientKey IS NOT NULL
      AND (ProcedureName ILIKE '%CT Chest%' OR ProcedureName ILIKE '%Pulmonary Function%')
  ) GROUP BY PatientKey
)
SELECT s.PatientKey, p.DurableKey, p.PrimaryMRN, p.AgeInYears AS Age, p.BirthDate, p.Sex, p.Ethnicity,
       p.FirstRace, p.SecondRace, p.ThirdRace, p.FourthRace, p.FifthRace, p.MultiRacial,
       CAST(CAST(v.WeightInGrams AS DECIMAL(18,0)) * 0.001 AS DECIMAL(18,3)) AS WeightInKg,
       v.HeightInCentimeters, v.BodyMassIndex, p.HighestLevelOfEducation, p.SmokingStatus,
       a.NationalPercentileRank, a.StateDecileRank, e.Score AS eFI_Score, e.Percentile AS eFI_Percentile,
       s.FirstBillingDate, s.ICD_Codes, m.LAMA, m.LABA, m.ICS,
       pr.CTChestPerformed, pr.CTChestDate, pr.PFTPerformed, pr.PFTDate
FROM summary s
JOIN patient_dim p ON p.PatientKey = s.PatientKey
LEFT JOIN vitals v ON v.PatientKey = s.PatientKey AND v.rn = 1
LEFT JOIN adi a ON a.PatientKey = s.PatientKey
LEFT JOIN efi e ON e.PatientDurableKey = p.DurableKey
LEFT JOIN meds m ON m.PatientKey = s.PatientKey
LEFT JOIN procs pr ON pr.PatientKey = s.PatientKey
WHERE p.AgeInYears IS NOT NULL
