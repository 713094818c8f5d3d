-- Share of each top-twenty hero within the top twenty.
WITH top AS (
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, hero_name ASC) AS INTEGER) AS "rank", hero_name,
  CAST(count(*) AS BIGINT) AS pick_count
FROM event_index WHERE hero_name IS NOT NULL GROUP BY hero_name
ORDER BY pick_count DESC, hero_name ASC LIMIT 20
)
SELECT "rank", hero_name, pick_count, CAST(pick_count AS DOUBLE) / sum(pick_count) OVER () AS share FROM top
