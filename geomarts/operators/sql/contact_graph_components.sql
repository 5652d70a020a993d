WITH RECURSIVE edges AS (
       SELECT user_left AS src, user_right AS dst FROM contact_pairs
       UNION SELECT user_right, user_left FROM contact_pairs),
     reach(v, r) AS (
       SELECT src, src FROM edges
       UNION
       SELECT e.dst, reach.r FROM reach JOIN edges e ON e.src = reach.v),
     labels AS (SELECT v, min(r) AS component_id FROM reach GROUP BY v)
SELECT v AS user_id, component_id, CAST(count(*) OVER (PARTITION BY component_id) AS BIGINT) AS component_size
FROM labels
