-- Current profile of every player from the latest fetch with a non-empty record list.
WITH usable AS (
  SELECT person_id, fetched_at, payload FROM player_profiles
  WHERE error IS NULL AND json_valid(payload)
    AND json_type(payload, '$.CommonPlayerInfo[0]') = 'OBJECT'
),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY fetched_at DESC) AS rn
                 FROM usable) WHERE rn = 1
)
SELECT person_id, fetched_at,
       json_extract_string(payload, '$.CommonPlayerInfo[0].FIRST_NAME') AS first_name,
       json_extract_string(payload, '$.CommonPlayerInfo[0].LAST_NAME') AS last_name,
       json_extract_string(payload, '$.CommonPlayerInfo[0].BIRTHDATE') AS birthdate,
       json_extract_string(payload, '$.CommonPlayerInfo[0].HEIGHT') AS height,
       TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(payload, '$.CommonPlayerInfo[0].WEIGHT')) AS DOUBLE)) AS INTEGER) AS weight,
       json_extract_string(payload, '$.CommonPlayerInfo[0].POSITION') AS position,
       TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(payload, '$.CommonPlayerInfo[0].TEAM_ID')) AS DOUBLE)) AS INTEGER) AS team_id,
       TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(payload, '$.CommonPlayerInfo[0].FROM_YEAR')) AS DOUBLE)) AS INTEGER) AS from_year,
       TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(payload, '$.CommonPlayerInfo[0].TO_YEAR')) AS DOUBLE)) AS INTEGER) AS to_year,
       json_extract_string(payload, '$.CommonPlayerInfo[0].DRAFT_YEAR') AS draft_year
FROM latest
