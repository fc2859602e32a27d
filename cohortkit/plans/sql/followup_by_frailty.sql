WITH patients AS (
  SELECT PatientKey, CASE WHEN regexp_full_match(trim(eFI_Score, ' '), '[0-9]+([.][0-9]+)?')
                          THEN CAST(trim(eFI_Score, ' ') AS DECIMAL(38,18)) END AS score
  FROM (@cohort_features_as_of)
), banded AS (
  SELECT PatientKey, CASE WHEN score <= 1 THEN CAST(floor(score * 10) / 10 AS DECIMAL(2,1)) END AS FrailtyBand FROM patients
), visits AS (
  SELECT b.FrailtyBand, v.PatientKey, v.VisitType FROM (@cohort_visits) v JOIN banded b USING (PatientKey)
), pairs AS (
  SELECT FrailtyBand, VisitType, Patients
  FROM (SELECT FrailtyBand, COUNT(*) AS Patients FROM banded GROUP BY FrailtyBand), (SELECT DISTINCT VisitType FROM visits)
)
SELECT p.FrailtyBand, p.VisitType, p.Patients, COUNT(DISTINCT v.PatientKey) AS PatientsWithVisits,
       COUNT(v.PatientKey) AS Visits, COUNT(v.PatientKey) / p.Patients AS VisitsPerPatient
FROM pairs p LEFT JOIN visits v ON v.VisitType = p.VisitType AND v.FrailtyBand IS NOT DISTINCT FROM p.FrailtyBand
GROUP BY p.FrailtyBand, p.VisitType, p.Patients
