platform_facts AS (
    SELECT *, if(contains(user_agent, '('), substr(user_agent, strpos(user_agent, '(') + 1), NULL) AS bracketed,
           nullif(trim(split_part(replace(bracketed, ')', ';'), ';', 1), ' '), '') AS platform
    FROM facts
)
