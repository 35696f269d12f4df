-- Total landed rows and number of games, a null game id counting as one more game.
SELECT count(*) AS total_actions,
       count(DISTINCT gameId) + coalesce(max(CASE WHEN gameId IS NULL THEN 1 ELSE 0 END), 0) AS games
FROM play_by_play
