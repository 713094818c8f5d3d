-- Counts per team, then per result within the two largest teams.
WITH pairs AS (
  SELECT team, result, count(*) AS result_count FROM event_index WHERE team IS NOT NULL GROUP BY team, result
),
teams AS (
  SELECT team, sum(result_count) AS team_count FROM pairs GROUP BY team
),
kept AS (
  SELECT team, team_count, row_number() OVER (ORDER BY team_count DESC, team ASC) AS team_rank FROM teams
  QUALIFY team_rank <= 2
),
inner_rank AS (
  SELECT p.team, p.result, k.team_count, p.result_count, k.team_rank,
    row_number() OVER (PARTITION BY p.team ORDER BY p.result_count DESC, p.result ASC) AS result_rank
  FROM pairs p JOIN kept k ON p.team = k.team WHERE p.result IS NOT NULL
)
SELECT team, result, CAST(team_count AS BIGINT) AS team_count, CAST(result_count AS BIGINT) AS result_count,
  CAST(team_rank AS INTEGER) AS team_rank, CAST(result_rank AS INTEGER) AS result_rank
FROM inner_rank WHERE result_rank <= 3
