-- Rows with a null attribute, and every extra copy of a repeated whole row.
WITH p AS (
  SELECT gameId AS game_id,
       actionNumber AS action_number,
       clock AS clock,
       period AS period,
       teamId AS team_id,
       teamTricode AS team_tricode,
       personId AS person_id,
       playerName AS player_name,
       playerNameI AS player_name_i,
       xLegacy AS x_legacy,
       yLegacy AS y_legacy,
       shotDistance AS shot_distance,
       shotResult AS shot_result,
       isFieldGoal AS is_field_goal,
       scoreHome AS score_home,
       scoreAway AS score_away,
       pointsTotal AS points_total,
       location AS location,
       description AS description,
       actionType AS action_type,
       subType AS sub_type,
       videoAvailable AS video_available,
       shotValue AS shot_value,
       actionId AS action_id
  FROM play_by_play
),
bad AS (
  SELECT *, 'null_attribute' AS reason FROM p
  WHERE action_type IS NULL OR sub_type IS NULL OR shot_result IS NULL OR is_field_goal IS NULL
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY game_id, action_number, clock, period, team_id, team_tricode, person_id, player_name, player_name_i, x_legacy, y_legacy, shot_distance, shot_result, is_field_goal, score_home, score_away, points_total, location, description, action_type, sub_type, video_available, shot_value, action_id) AS copy_no
  FROM p
  WHERE action_type IS NOT NULL AND sub_type IS NOT NULL AND shot_result IS NOT NULL
    AND is_field_goal IS NOT NULL
)
SELECT * FROM bad
UNION ALL
SELECT * EXCLUDE (copy_no), 'repeated_row' AS reason FROM numbered WHERE copy_no > 1
