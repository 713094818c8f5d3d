-- Twenty hero names with the most serving documents.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, hero_name ASC) AS INTEGER) AS "rank", hero_name,
  CAST(count(*) AS BIGINT) AS pick_count
FROM event_index WHERE hero_name IS NOT NULL GROUP BY hero_name
ORDER BY pick_count DESC, hero_name ASC LIMIT 20
