SELECT PatientKey,
       CASE WHEN bool_or(COALESCE(GenericName ILIKE '%tiotropium%', false)) THEN 'Y' ELSE 'N' END AS LAMA,
       CASE WHEN bool_or(COALESCE(GenericName ILIKE '%salmeterol%', false)) THEN 'Y' ELSE 'N' END AS LABA,
       CASE WHEN bool_or(COALESCE(GenericName ILIKE '%budesonide%', false)) THEN 'Y' ELSE 'N' END AS ICS
FROM medication_order_fact
WHERE OrderedDateKey < 20230228 AND Route IS NOT NULL AND NOT (Route ILIKE '%nasal%') AND PatientKey IS NOT NULL
GROUP BY PatientKey
