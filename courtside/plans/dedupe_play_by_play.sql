-- Each distinct whole landed row once.
SELECT DISTINCT gameId AS game_id,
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
