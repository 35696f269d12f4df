-- The second matching subtype in code-point order.
SELECT subtype
FROM (SELECT DISTINCT subType AS subtype FROM play_by_play WHERE subType LIKE '%Float%')
ORDER BY subtype
LIMIT 1 OFFSET 1
