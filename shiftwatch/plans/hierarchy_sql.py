"""Reference SQL (DuckDB dialect) for the leader hierarchy, as recursive walks."""

from shiftwatch.operators.spans_sql import OVERTIME_FLAGS_DAILY_SQL

LEADER_CHAIN_SQL = """
WITH RECURSIVE pairs AS (SELECT DISTINCT userid, supervisor FROM users WHERE userid IS NOT NULL),
info AS (
  SELECT userid, count(DISTINCT supervisor) + max(CASE WHEN supervisor IS NULL THEN 1 ELSE 0 END) AS n_sup,
         max(supervisor) AS sup
  FROM pairs GROUP BY userid),
walk(start, cur, depth, path) AS (
  SELECT userid, userid, 0, CAST([] AS VARCHAR[]) FROM info
  UNION ALL
  SELECT w.start, i.sup, w.depth + 1, list_append(w.path, w.cur)
  FROM walk w JOIN info i ON w.cur = i.userid
  WHERE NOT list_contains(w.path, w.cur) AND i.n_sup < 2 AND i.sup IS NOT NULL
    AND i.sup IN (SELECT userid FROM info)),
last AS (
  SELECT w.*, row_number() OVER (PARTITION BY start ORDER BY depth DESC) AS rn FROM walk w),
final AS (
  SELECT l.start AS userid, l.cur, l.depth,
         CASE WHEN list_contains(l.path, l.cur) THEN 'cycle'
              WHEN i.n_sup >= 2 THEN 'ambiguous'
              WHEN i.sup IS NULL THEN CASE WHEN l.depth = 0 THEN 'top' ELSE 'ok' END
              ELSE 'broken' END AS status
  FROM last l JOIN info i ON l.cur = i.userid WHERE l.rn = 1)
SELECT userid, status,
       CASE WHEN status IN ('cycle', 'ambiguous') THEN NULL ELSE CAST(depth AS INTEGER) END AS depth,
       CASE WHEN status IN ('cycle', 'ambiguous') THEN NULL ELSE cur END AS root
FROM final
"""

ANCESTORS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT userid, supervisor FROM users WHERE supervisor IS NOT NULL AND userid IS NOT NULL),
c(login, ancestor, steps, path) AS (
  SELECT userid, supervisor, 1, [userid, supervisor] FROM e WHERE supervisor <> userid
  UNION ALL
  SELECT c.login, e.supervisor, c.steps + 1, list_append(c.path, e.supervisor)
  FROM c JOIN e ON c.ancestor = e.userid
  WHERE e.supervisor <> c.login AND NOT list_contains(c.path, e.supervisor))
SELECT login, ancestor, max(steps) AS steps FROM c GROUP BY login, ancestor
"""

TEAM_SIZE_ROLLUP_SQL = f"""
WITH e AS (SELECT DISTINCT userid, supervisor FROM users WHERE supervisor IS NOT NULL),
a AS ({ANCESTORS_SQL}),
leads AS (SELECT DISTINCT supervisor AS userid FROM e WHERE supervisor IN (SELECT userid FROM users))
SELECT l.userid,
       (SELECT count(DISTINCT e.userid) FROM e WHERE e.supervisor = l.userid) AS direct_reports,
       (SELECT count(DISTINCT a.login) FROM a WHERE a.ancestor = l.userid) AS all_reports,
       CAST(coalesce((SELECT max(a.steps) FROM a WHERE a.ancestor = l.userid), 0) AS INTEGER) AS max_depth_below
FROM leads l
"""

OVERTIME_BY_MANAGER_TREE_SQL = f"""
WITH a AS ({ANCESTORS_SQL})
SELECT a.ancestor, count(*) AS flagged_days, count(DISTINCT f.userid) AS workers
FROM ({OVERTIME_FLAGS_DAILY_SQL}) f JOIN a ON f.userid = a.login
WHERE f.both_grace = 'Sim'
GROUP BY a.ancestor
"""
