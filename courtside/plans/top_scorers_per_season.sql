-- Ten leading scorers of each season, ties at the cut kept.
WITH s AS (
  SELECT CAST(2000 + CAST(substr(gameId, 4, 2) AS INTEGER) AS VARCHAR) || '-' || lpad(CAST((2000 + CAST(substr(gameId, 4, 2) AS INTEGER) + 1) % 100 AS VARCHAR), 2, '0') AS season_year, personId AS person_id, CAST(sum(CASE WHEN actionType = 'Made Shot' THEN coalesce(shotValue, 0) WHEN actionType = 'Free Throw' AND shotResult = 'Made' THEN 1 ELSE 0 END) AS BIGINT) AS pts
  FROM (SELECT DISTINCT * FROM play_by_play) WHERE personId <> 0 GROUP BY 1, 2
),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY season_year ORDER BY pts DESC) AS INTEGER) AS rank FROM s)
SELECT season_year, person_id, pts, rank FROM r WHERE rank <= 10
