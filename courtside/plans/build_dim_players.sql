-- Roster players with their current profile (latest fetch with a non-empty record list) nested.
WITH usable AS (
  SELECT person_id, fetched_at, payload FROM player_profiles
  WHERE error IS NULL AND json_valid(payload)
    AND json_type(payload, '$.CommonPlayerInfo[0]') = 'OBJECT'
),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY fetched_at DESC) AS rn
                 FROM usable) WHERE rn = 1
),
prof AS (
  SELECT person_id,
         struct_pack(
           fetched_at := fetched_at,
           first_name := json_extract_string(payload, '$.CommonPlayerInfo[0].FIRST_NAME'),
           last_name := json_extract_string(payload, '$.CommonPlayerInfo[0].LAST_NAME'),
           display_first_last := json_extract_string(payload, '$.CommonPlayerInfo[0].DISPLAY_FIRST_LAST'),
           display_last_comma_first := json_extract_string(payload, '$.CommonPlayerInfo[0].DISPLAY_LAST_COMMA_FIRST'),
           display_fi_last := json_extract_string(payload, '$.CommonPlayerInfo[0].DISPLAY_FI_LAST'),
           player_slug := json_extract_string(payload, '$.CommonPlayerInfo[0].PLAYER_SLUG'),
           birthdate := json_extract_string(payload, '$.CommonPlayerInfo[0].BIRTHDATE'),
           school := json_extract_string(payload, '$.CommonPlayerInfo[0].SCHOOL'),
           country := json_extract_string(payload, '$.CommonPlayerInfo[0].COUNTRY'),
           last_affiliation := json_extract_string(payload, '$.CommonPlayerInfo[0].LAST_AFFILIATION'),
           height := json_extract_string(payload, '$.CommonPlayerInfo[0].HEIGHT'),
           weight := TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(payload, '$.CommonPlayerInfo[0].WEIGHT')) AS DOUBLE)) AS INTEGER),
           season_exp := TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(payload, '$.CommonPlayerInfo[0].SEASON_EXP')) AS DOUBLE)) AS INTEGER),
           jersey := json_extract_string(payload, '$.CommonPlayerInfo[0].JERSEY'),
           position := json_extract_string(payload, '$.CommonPlayerInfo[0].POSITION'),
           rosterstatus := json_extract_string(payload, '$.CommonPlayerInfo[0].ROSTERSTATUS'),
           team_id := TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(payload, '$.CommonPlayerInfo[0].TEAM_ID')) AS DOUBLE)) AS INTEGER),
           team_name := json_extract_string(payload, '$.CommonPlayerInfo[0].TEAM_NAME'),
           team_abbreviation := json_extract_string(payload, '$.CommonPlayerInfo[0].TEAM_ABBREVIATION'),
           team_code := json_extract_string(payload, '$.CommonPlayerInfo[0].TEAM_CODE'),
           team_city := json_extract_string(payload, '$.CommonPlayerInfo[0].TEAM_CITY'),
           playercode := json_extract_string(payload, '$.CommonPlayerInfo[0].PLAYERCODE'),
           from_year := TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(payload, '$.CommonPlayerInfo[0].FROM_YEAR')) AS DOUBLE)) AS INTEGER),
           to_year := TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(payload, '$.CommonPlayerInfo[0].TO_YEAR')) AS DOUBLE)) AS INTEGER),
           dleague_flag := json_extract_string(payload, '$.CommonPlayerInfo[0].DLEAGUE_FLAG'),
           nba_flag := json_extract_string(payload, '$.CommonPlayerInfo[0].NBA_FLAG'),
           games_played_flag := json_extract_string(payload, '$.CommonPlayerInfo[0].GAMES_PLAYED_FLAG'),
           draft_year := json_extract_string(payload, '$.CommonPlayerInfo[0].DRAFT_YEAR'),
           draft_round := json_extract_string(payload, '$.CommonPlayerInfo[0].DRAFT_ROUND'),
           draft_number := json_extract_string(payload, '$.CommonPlayerInfo[0].DRAFT_NUMBER')
         ) AS profile
  FROM latest
)
SELECT r.PERSON_ID AS person_id, r.DISPLAY_LAST_COMMA_FIRST AS display_last_comma_first,
       r.DISPLAY_FIRST_LAST AS display_first_last, r.ROSTERSTATUS AS rosterstatus,
       r.FROM_YEAR AS from_year, r.TO_YEAR AS to_year, r.PLAYERCODE AS playercode,
       r.PLAYER_SLUG AS player_slug, r.TEAM_ID AS team_id, r.TEAM_CITY AS team_city,
       r.TEAM_NAME AS team_name, r.TEAM_ABBREVIATION AS team_abbreviation, r.TEAM_CODE AS team_code,
       r.GAMES_PLAYED_FLAG AS games_played_flag,
       r.OTHERLEAGUE_EXPERIENCE_CH AS otherleague_experience_ch, p.profile
FROM roster r LEFT JOIN prof p ON p.person_id = r.PERSON_ID
