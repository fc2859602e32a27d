WITH keyed AS (
  SELECT PatientKey, EncounterKey,
         CASE WHEN DateKey BETWEEN 10000101 AND 99991231 THEN try_strptime(CAST(DateKey AS VARCHAR), '%Y%m%d')::DATE END AS d1,
         CASE WHEN EndDateKey BETWEEN 10000101 AND 99991231 THEN try_strptime(CAST(EndDateKey AS VARCHAR), '%Y%m%d')::DATE END AS d2
  FROM encounter_fact WHERE VisitType = 'Hospital Encounter' AND PatientKey IS NOT NULL
), spans AS (
  SELECT PatientKey, EncounterKey, d1, CASE WHEN d2 >= d1 THEN d2 ELSE d1 END AS d2 FROM keyed WHERE d1 IS NOT NULL
), marked AS (
  SELECT *, MAX(d2) OVER (PARTITION BY PatientKey ORDER BY d1, EncounterKey
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
  FROM spans
), numbered AS (
  SELECT *, SUM(CASE WHEN d1 <= reached THEN 0 ELSE 1 END)
            OVER (PARTITION BY PatientKey ORDER BY d1, EncounterKey ROWS UNBOUNDED PRECEDING) AS stay
  FROM marked
), stays AS (
  SELECT PatientKey, MIN(d1) AS admitted, MAX(d2) AS discharged, COUNT(*) AS Encounters
  FROM numbered GROUP BY PatientKey, stay
), gaps AS (
  SELECT *, LEAD(admitted) OVER (PARTITION BY PatientKey ORDER BY admitted) - discharged AS days FROM stays
), cohort AS (
  SELECT b.PatientKey
  FROM billing_account_fact b
  JOIN diagnosis_bridge r ON r.DiagnosisComboKey = b.DiagnosisComboKey
  JOIN diagnosis_terminology_dim t ON t.DiagnosisKey = r.DiagnosisKey
  WHERE t.Type = 'ICD-10-CM' AND t.Value = 'F41.0' AND b.CodingDateKey BETWEEN 20210328 AND 20230228
    AND b.PatientKey IS NOT NULL
  GROUP BY b.PatientKey HAVING COUNT(DISTINCT b.BillingAccountKey) >= 2
)
SELECT PatientKey, CAST(strftime(admitted, '%Y%m%d') AS INTEGER) AS AdmitDateKey,
       CAST(strftime(discharged, '%Y%m%d') AS INTEGER) AS DischargeDateKey, Encounters,
       CAST(days AS INTEGER) AS DaysToReadmission, CASE WHEN days <= 30 THEN 'Y' ELSE 'N' END AS Readmitted,
       CASE WHEN PatientKey IN (SELECT PatientKey FROM cohort) THEN 'Y' ELSE 'N' END AS InCohort
FROM gaps
