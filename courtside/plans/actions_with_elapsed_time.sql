-- Distinct actions with seconds elapsed since tip-off, through the clock dimension.
WITH clock AS (
  SELECT 'PT' || lpad(CAST(m AS VARCHAR), 2, '0') || 'M' || lpad(CAST(s AS VARCHAR), 2, '0')
           || '.' || CAST(t AS VARCHAR) || '0S' AS clock,
         p AS period, m * 60 + s + t / 10.0 AS remaining
  FROM range(1, 10) r1(p), range(0, 13) r2(m), range(0, 60) r3(s), range(0, 10) r4(t)
  WHERE m <= CASE WHEN p < 5 THEN 12 ELSE 5 END
),
a AS (SELECT gameId AS game_id, actionNumber AS action_number, actionId AS action_id, period,
             clock FROM (SELECT DISTINCT * FROM play_by_play))
SELECT a.game_id, a.action_number, a.action_id, a.period, a.clock,
       CAST(CASE WHEN a.period <= 4 THEN (a.period - 1) * 720 + 720 - c.remaining
                 ELSE 2880 + (a.period - 5) * 300 + 300 - c.remaining END AS DOUBLE) AS elapsed_seconds
FROM a LEFT JOIN clock c ON c.period = a.period AND c.clock = a.clock
