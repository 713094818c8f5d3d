-- The first fifty rows of every listing poll.
SELECT poll_id, pos, match_id FROM match_listing
QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY pos) <= 50
