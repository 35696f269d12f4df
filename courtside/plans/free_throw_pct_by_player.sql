-- Free-throw attempts, makes and rate per player, over distinct actions.
SELECT personId AS person_id, count(*) AS fta,
       count(*) FILTER (WHERE shotResult = 'Made') AS ftm,
       CAST(count(*) FILTER (WHERE shotResult = 'Made') AS DOUBLE) / count(*) AS ft_pct
FROM (SELECT DISTINCT * FROM play_by_play)
WHERE actionType = 'Free Throw' AND shotResult IN ('Made', 'Missed') AND personId <> 0
GROUP BY personId
