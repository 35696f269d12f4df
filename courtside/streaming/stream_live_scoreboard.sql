-- Greatest running scores, greatest period and distinct rows of every game.
SELECT gameId AS game_id, max(TRY_CAST(trim(scoreHome) AS BIGINT)) AS home_score, max(TRY_CAST(trim(scoreAway) AS BIGINT)) AS away_score, max(period) AS period,
       count(*) AS actions
FROM (SELECT DISTINCT * FROM play_by_play) GROUP BY gameId
