-- First and last season and games of every player against the roster's years.
WITH s AS (
  SELECT personId AS person_id,
         CAST(min(2000 + CAST(substr(gameId, 4, 2) AS INTEGER)) AS INTEGER) AS first_year,
         CAST(max(2000 + CAST(substr(gameId, 4, 2) AS INTEGER)) AS INTEGER) AS last_year,
         count(DISTINCT gameId) AS games
  FROM play_by_play WHERE personId <> 0 GROUP BY personId
)
SELECT s.person_id, s.first_year, s.last_year, s.games,
       TRY_CAST(trim(r.FROM_YEAR) AS INTEGER) AS roster_from_year,
       TRY_CAST(trim(r.TO_YEAR) AS INTEGER) AS roster_to_year,
       (TRY_CAST(trim(r.FROM_YEAR) AS INTEGER) IS NULL OR TRY_CAST(trim(r.TO_YEAR) AS INTEGER) IS NULL
        OR s.first_year < TRY_CAST(trim(r.FROM_YEAR) AS INTEGER)
        OR s.last_year > TRY_CAST(trim(r.TO_YEAR) AS INTEGER)) AS outside_span
FROM s LEFT JOIN roster r ON r.PERSON_ID = s.person_id
