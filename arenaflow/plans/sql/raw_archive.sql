-- Latest raw text per integer match id among file versions that are JSON objects.
WITH parsed AS (
  SELECT path, modified_at, content,
    CASE WHEN json_valid(content) THEN content END AS j
  FROM match_files
),
candidates AS (
  SELECT path, modified_at, content, CAST(json_extract_string(j, '$.match_id') AS BIGINT) AS match_id
  FROM parsed
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.match_id') IN ('UBIGINT', 'BIGINT')
)
SELECT match_id, content AS raw, modified_at AS archived_at FROM candidates
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY modified_at DESC, path DESC) = 1
