-- Actions with all four attributes present, keyed by the action dimension.
WITH dim AS (
  SELECT actionType, subType, shotResult, isFieldGoal,
         CAST(row_number() OVER (ORDER BY actionType ASC NULLS FIRST, subType ASC NULLS FIRST,
                                          shotResult ASC NULLS FIRST, isFieldGoal ASC NULLS FIRST)
              AS INTEGER) AS action_key
  FROM (SELECT DISTINCT actionType, subType, shotResult, isFieldGoal FROM play_by_play)
)
SELECT p.gameId AS game_id, p.actionNumber AS action_number, p.clock, p.period,
       p.teamId AS team_id, p.personId AS person_id, p.xLegacy AS x_legacy,
       p.yLegacy AS y_legacy, p.shotDistance AS shot_distance, p.scoreHome AS score_home,
       p.scoreAway AS score_away, p.pointsTotal AS points_total, p.location, p.description,
       p.videoAvailable AS video_available, p.shotValue AS shot_value, p.actionId AS action_id,
       d.action_key
FROM play_by_play p
JOIN dim d ON d.actionType = p.actionType AND d.subType = p.subType
          AND d.shotResult = p.shotResult AND d.isFieldGoal = p.isFieldGoal
