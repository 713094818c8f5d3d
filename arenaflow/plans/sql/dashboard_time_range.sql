-- The hero pick panel over documents stamped in April 2026 (inclusive bounds).
WITH in_range AS (
  SELECT * FROM event_index
  WHERE try_strptime("timestamp", ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z'])
        BETWEEN TIMESTAMPTZ '2026-04-01 00:00:00+00' AND TIMESTAMPTZ '2026-04-30 23:59:59.999999+00'
)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, hero_name ASC) AS INTEGER) AS "rank", hero_name,
  CAST(count(*) AS BIGINT) AS pick_count
FROM in_range WHERE hero_name IS NOT NULL GROUP BY hero_name
ORDER BY pick_count DESC, hero_name ASC LIMIT 20
