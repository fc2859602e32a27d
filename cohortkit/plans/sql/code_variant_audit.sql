WITH target(Code) AS (VALUES ('F41.0')),
variants AS (
  SELECT DISTINCT t.Code, d.Type, d.Value, d.DiagnosisKey
  FROM diagnosis_terminology_dim d
  JOIN target t
    ON upper(regexp_replace(d.Value, '[\s.]', '', 'g')) = upper(regexp_replace(t.Code, '[\s.]', '', 'g'))
  WHERE d.Value IS NOT NULL AND d.Value <> t.Code
),
accounts AS (
  SELECT DISTINCT v.Code, v.Type, v.Value, b.BillingAccountKey
  FROM variants v
  JOIN diagnosis_bridge r ON r.DiagnosisKey = v.DiagnosisKey
  JOIN billing_account_fact b ON b.DiagnosisComboKey = r.DiagnosisComboKey
)
SELECT v.Code, v.Type, v.Value, COUNT(DISTINCT v.DiagnosisKey) AS DiagnosisKeys,
       (SELECT COUNT(*) FROM accounts a WHERE a.Code = v.Code AND a.Type IS NOT DISTINCT FROM v.Type AND a.Value = v.Value) AS Accounts
FROM variants v
GROUP BY v.Code, v.Type, v.Value
