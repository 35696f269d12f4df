-- Versions of every player's profile: runs of equal usable fetches in time order.
WITH fetches AS (
  SELECT DISTINCT person_id, fetched_at,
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
  FROM player_profiles
  WHERE error IS NULL AND json_valid(payload) AND json_type(payload, '$.CommonPlayerInfo[0]') = 'OBJECT'
),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY fetched_at)
          - row_number() OVER (PARTITION BY person_id, first_name, last_name, birthdate, height, weight, position,
                               team_id, from_year, to_year, draft_year ORDER BY fetched_at) AS run
  FROM fetches
),
versions AS (
  SELECT person_id, min(fetched_at) AS valid_from, first_name, last_name, birthdate, height, weight, position,
         team_id, from_year, to_year, draft_year
  FROM runs GROUP BY person_id, first_name, last_name, birthdate, height, weight, position,
                     team_id, from_year, to_year, draft_year, run
)
SELECT person_id, valid_from, lead(valid_from) OVER (PARTITION BY person_id ORDER BY valid_from) AS valid_to,
       first_name, last_name, birthdate, height, weight, position, team_id, from_year, to_year, draft_year
FROM versions
