-- Listed match ids with their collection status.
WITH listed AS (SELECT match_id, count(*) AS times_listed FROM match_listing GROUP BY match_id),
fetched AS (SELECT match_id, count(*) AS fetches FROM match_details WHERE match_id IS NOT NULL GROUP BY match_id)
SELECT l.match_id, CASE WHEN f.fetches IS NOT NULL THEN 'collected' ELSE 'failed' END AS status,
  CAST(l.times_listed AS BIGINT) AS times_listed, CAST(coalesce(f.fetches, 0) AS BIGINT) AS fetches
FROM listed l LEFT JOIN fetched f ON f.match_id = l.match_id
