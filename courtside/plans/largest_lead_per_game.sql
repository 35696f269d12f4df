-- Largest lead of each side in every game.
SELECT gameId AS game_id,
       CAST(greatest(coalesce(max(TRY_CAST(trim(scoreHome) AS BIGINT) - TRY_CAST(trim(scoreAway) AS BIGINT)), 0), 0) AS BIGINT) AS home_max_lead,
       CAST(greatest(coalesce(max(TRY_CAST(trim(scoreAway) AS BIGINT) - TRY_CAST(trim(scoreHome) AS BIGINT)), 0), 0) AS BIGINT) AS away_max_lead
FROM play_by_play GROUP BY gameId
