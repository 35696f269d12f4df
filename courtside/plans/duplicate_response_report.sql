-- One row per landed game-log response with its recency rank among successful fetches.
WITH r AS (
  SELECT response_id, min(season_type) AS season_type, max(fetched_at) AS fetched_at,
         max(SEASON_YEAR) AS season_year, bool_or(error IS NOT NULL) AS failed,
         count(GAME_ID) AS records
  FROM team_game_logs GROUP BY response_id
)
SELECT response_id, season_type, fetched_at, season_year, failed, records,
       CASE WHEN NOT failed THEN CAST(rank() OVER (PARTITION BY season_type, season_year, failed
                                                   ORDER BY fetched_at DESC) AS INTEGER) END
         AS fetch_rank
FROM r
