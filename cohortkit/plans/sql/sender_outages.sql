WITH deliveries AS (
  SELECT DISTINCT SRC_ORG_ID, RECEIVED_DATETIME AS received FROM docs_rcvd_delivery
  WHERE SRC_ORG_ID IS NOT NULL AND RECEIVED_DATETIME IS NOT NULL
), spells AS (
  SELECT SRC_ORG_ID, received, lead(received) OVER (PARTITION BY SRC_ORG_ID ORDER BY received) AS later, MAX(received) OVER () AS newest FROM deliveries
)
SELECT SRC_ORG_ID, received AS SilentFrom, later AS SilentTo,
       CAST(date_sub('day', received, coalesce(later, newest)) AS INTEGER) AS DaysSilent
FROM spells WHERE coalesce(later, newest) > received + INTERVAL 30 DAY
