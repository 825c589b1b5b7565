-- Contract root and depth of every subscription by walking parent links; conflicting parents,
-- cycles and their descendants give NULL.
WITH RECURSIVE links AS (
    SELECT DISTINCT subscription_id, parent_id, root_id FROM activations WHERE subscription_id IS NOT NULL
), nodes AS (
    SELECT subscription_id, count(DISTINCT parent_id) AS n_parents, max(parent_id) AS parent,
           CASE WHEN count(root_id) = count(*) AND min(root_id) = max(root_id) THEN max(root_id) END AS stored_root_id
    FROM links GROUP BY 1
), edges AS (
    SELECT n.subscription_id AS s, n.n_parents > 1 AS conflict,
           CASE WHEN n.n_parents = 1 AND n.parent IN (SELECT subscription_id FROM nodes) THEN n.parent END AS par
    FROM nodes n
), walk(s, cur, depth) AS (
    SELECT s, s, 0 FROM edges
    UNION ALL
    SELECT w.s, e.par, w.depth + 1 FROM walk w JOIN edges e ON e.s = w.cur
    WHERE e.par IS NOT NULL AND NOT e.conflict AND w.depth < 500
), ends AS (
    SELECT s, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY s
), resolved AS (
    SELECT ends.s, CASE WHEN NOT e.conflict AND e.par IS NULL THEN ends.cur END AS resolved_root,
           CASE WHEN NOT e.conflict AND e.par IS NULL THEN CAST(ends.depth AS INTEGER) END AS depth
    FROM ends JOIN edges e ON e.s = ends.cur
)
SELECT r.s AS subscription_id, r.resolved_root, r.depth, n.stored_root_id,
       coalesce(r.resolved_root = n.stored_root_id, false) AS consistent
FROM resolved r JOIN nodes n ON n.subscription_id = r.s
