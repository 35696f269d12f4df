-- Distinct action attribute combinations numbered in attribute order, nulls first.
SELECT shotResult AS shot_result, isFieldGoal AS is_field_goal, actionType AS action_type,
       subType AS sub_type,
       CAST(row_number() OVER (ORDER BY actionType ASC NULLS FIRST, subType ASC NULLS FIRST,
                                        shotResult ASC NULLS FIRST, isFieldGoal ASC NULLS FIRST)
            AS INTEGER) AS action_key
FROM (SELECT DISTINCT actionType, subType, shotResult, isFieldGoal FROM play_by_play)
