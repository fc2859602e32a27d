
  WITH tallies AS (
    SELECT * EXCLUDE (kind, organisation), COUNT(*) AS links, COUNT(*) FILTER (WHERE kind = 400) AS internal,
           COUNT(kind) AS known, COUNT(DISTINCT organisation) AS organisations, MIN(organisation) AS sender
    FROM kept_links GROUP BY ALL
  ),
  outcomes AS (
    SELECT *, CASE WHEN internal = links THEN 'internal' WHEN known = 0 THEN 'unknown'
                   ELSE LEAST(organisations, 2) || ' senders' END AS outcome
    FROM tallies
  ),
  meanings (outcome, id, kind) AS (
    VALUES ('internal', '1|3', 1), ('0 senders', '1|2', 1), ('1 senders', '1|2|', 0), ('2 senders', '1|2|multiple', 0)
  )
  SELECT o.* EXCLUDE (links, internal, known, organisations, sender, outcome),
         m.id || IF(outcome = '1 senders', CAST(o.sender AS VARCHAR), '') AS SOURCEID, m.kind AS SOURCEIDTYPE
  FROM outcomes o LEFT JOIN meanings m USING (outcome)
