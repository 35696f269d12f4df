-- Distinct subtypes matching the default floater pattern.
SELECT DISTINCT subType AS subtype FROM play_by_play WHERE subType LIKE '%Float%'
