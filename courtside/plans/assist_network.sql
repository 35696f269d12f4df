-- Assists from each named assister to each scorer, per team, over distinct made shots.
SELECT teamId AS team_id,
       trim(regexp_extract(description, '\(([^(]*) (\d+) AST\)\z', 1)) AS assister_name,
       personId AS scorer_id, count(*) AS assists
FROM (SELECT DISTINCT * FROM play_by_play)
WHERE actionType = 'Made Shot' AND personId <> 0
  AND regexp_matches(description, '\(([^(]*) (\d+) AST\)\z')
GROUP BY 1, 2, 3
