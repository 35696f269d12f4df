-- Points per game at each age and a season later, over players with both seasons.
WITH seasons AS (
  SELECT personId, 2000 + CAST(substr(gameId, 4, 2) AS INTEGER) AS start,
         sum(CASE WHEN actionType = 'Made Shot' THEN coalesce(shotValue, 0)
                  WHEN actionType = 'Free Throw' AND shotResult = 'Made' THEN 1 ELSE 0 END) / count(DISTINCT gameId) AS ppg
  FROM (SELECT DISTINCT * FROM play_by_play) WHERE personId <> 0 GROUP BY 1, 2
),
births AS (
  SELECT person_id, TRY_CAST(substr(json_extract_string(arg_max(payload, fetched_at), '$.CommonPlayerInfo[0].BIRTHDATE'), 1, 4) AS INTEGER) AS born
  FROM player_profiles
  WHERE error IS NULL AND json_valid(payload) AND json_type(payload, '$.CommonPlayerInfo[0]') = 'OBJECT' GROUP BY person_id
)
SELECT a.start - born AS age, count(*) AS players, avg(a.ppg) AS pts_per_game, avg(b.ppg) AS next_pts_per_game
FROM seasons a JOIN seasons b ON b.personId = a.personId AND b.start = a.start + 1
JOIN births ON person_id = a.personId WHERE born IS NOT NULL GROUP BY 1
