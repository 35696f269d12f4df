-- Latest usable details record of every team named by successful game-log rows.
WITH teams AS (
  SELECT DISTINCT TEAM_ID FROM team_game_logs WHERE error IS NULL AND TEAM_ID IS NOT NULL
),
usable AS (
  SELECT team_id AS req, fetched_at, payload FROM team_details
  WHERE error IS NULL AND json_valid(payload) AND json_type(payload) = 'ARRAY'
    AND json_type(payload, '$[0]') = 'OBJECT'
),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY req ORDER BY fetched_at DESC) AS rn
                 FROM usable) WHERE rn = 1
)
SELECT TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(payload, '$[0].TEAM_ID')) AS DOUBLE)) AS INTEGER) AS team_id,
       json_extract_string(payload, '$[0].ABBREVIATION') AS abbreviation,
       json_extract_string(payload, '$[0].NICKNAME') AS nickname,
       TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(payload, '$[0].YEARFOUNDED')) AS DOUBLE)) AS INTEGER) AS year_founded,
       json_extract_string(payload, '$[0].CITY') AS city,
       json_extract_string(payload, '$[0].ARENA') AS arena,
       json_extract_string(payload, '$[0].ARENACAPACITY') AS arena_capacity,
       json_extract_string(payload, '$[0].OWNER') AS owner,
       json_extract_string(payload, '$[0].GENERALMANAGER') AS general_manager,
       json_extract_string(payload, '$[0].HEADCOACH') AS head_coach,
       json_extract_string(payload, '$[0].DLEAGUEAFFILIATION') AS d_league_affiliation
FROM latest WHERE req IN (SELECT TEAM_ID FROM teams)
