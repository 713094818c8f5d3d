-- Summary counts of a collector run over every fetched document.
WITH {{player_events}}
SELECT CAST((SELECT count(*) FROM match_details) AS BIGINT) AS matches_collected,
  CAST((SELECT count(*) FROM match_details
        WHERE len(list_filter(players, lambda p: coalesce(p.hero_id, 0) <> 0)) > 0) AS BIGINT) AS matches_with_events,
  CAST((SELECT count(*) FROM player_events) AS BIGINT) AS events_sent,
  CAST((SELECT count(*) FROM (SELECT DISTINCT hero_id, hero_name FROM player_events)) AS BIGINT) AS hero_groups
