-- Fetches and failures per whole UTC hour of fetch time.
SELECT date_trunc('hour', fetched_at) AS window_start, count(*) AS fetches,
       count(*) FILTER (WHERE error IS NOT NULL) AS failures,
       CAST(count(*) FILTER (WHERE error IS NOT NULL) AS DOUBLE) / count(*) AS failure_rate
FROM game_docs GROUP BY 1
