SELECT p.PatientKey, a.NationalPercentileRank, a.StateDecileRank
FROM patient_dim p JOIN area_deprivation_index_fact a ON a.AreaDeprivationIndexKey = p.AreaDeprivationIndexKey
