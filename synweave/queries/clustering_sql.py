"""DuckDB SQL reference implementations of the clustering queries."""

from synweave.queries.inputs_sql import DELIVERED_EDGES, SENSE_EDGES, voting_history_cte

_START_LABELS = "SELECT v, cls FROM start_classes"
_SINGLETON_LABELS = "SELECT DISTINCT u, u AS cls FROM sense_edges"

_DAMPED_EDGES = """
degrees AS (SELECT u AS v, count(*) AS degree FROM sense_edges GROUP BY u),
log_edges AS (
    SELECT u, v, weight / ln(degree + 1) AS weight FROM sense_edges JOIN degrees USING (v)
),
nolog_edges AS (SELECT u, v, weight / degree AS weight FROM sense_edges JOIN degrees USING (v))"""

GRAPH_CLUSTERING = f"""
WITH RECURSIVE {SENSE_EDGES}, {voting_history_cte("labels", "sense_edges", _START_LABELS)}
SELECT row_number() OVER (ORDER BY count(*) DESC, min(node)) - 1 AS cluster_no, cls,
       count(*) AS size, list(node ORDER BY node) AS members
FROM labels WHERE step = 10 GROUP BY cls
"""

EDGE_FILE_CLUSTERING = f"""
WITH RECURSIVE {DELIVERED_EDGES},
graph AS (SELECT src AS u, dst AS v, weight FROM delivered),
{voting_history_cte("labels", "graph", "SELECT DISTINCT u, u AS cls FROM graph")}
SELECT row_number() OVER (ORDER BY count(*) DESC, min(node)) - 1 AS cluster_no,
       count(*) AS size, list(node ORDER BY node) AS words
FROM labels WHERE step = 10 GROUP BY cls
"""

GRAPH_CLUSTERING_DAMPED = f"""
WITH RECURSIVE {SENSE_EDGES}, {_DAMPED_EDGES},
{voting_history_cte("by_log", "log_edges", _START_LABELS)}, {voting_history_cte("by_nolog", "nolog_edges", _START_LABELS)}
SELECT weighting, node, cls, count(*) OVER (PARTITION BY weighting, cls) AS size
FROM (SELECT 'DIST_LOG' AS weighting, * FROM by_log UNION ALL SELECT 'DIST_NOLOG', * FROM by_nolog)
WHERE step = 10
"""

MAJORITY_CLASS = f"""
WITH {SENSE_EDGES},
totals AS (
    SELECT u, cls, round(sum(weight), 6) AS score,
           row_number() OVER (PARTITION BY u ORDER BY score DESC, cls NULLS FIRST) AS place
    FROM sense_edges JOIN start_classes USING (v) GROUP BY u, cls
)
SELECT u AS node, max(cls) FILTER (place = 1 AND score > -1) AS cls, max(score) AS total,
       max(score) FILTER (place = 2) AS runner_up, count(*) AS classes
FROM totals GROUP BY u
"""

CLASS_VOTE_SHARES = f"""
WITH {SENSE_EDGES}
SELECT u AS node, cls, count(*) AS votes, sum(weight) AS total,
       total / sum(total) OVER (PARTITION BY u) AS share
FROM sense_edges JOIN start_classes USING (v)
WHERE weight > 0 AND cls IS NOT NULL GROUP BY u, cls
"""

VOTE_CONVERGENCE_TRACE = f"""
WITH RECURSIVE {SENSE_EDGES}, {voting_history_cte("labels", "sense_edges", _SINGLETON_LABELS)},
sizes AS (SELECT step, cls, count(*) AS size FROM labels GROUP BY ALL),
moves AS (
    SELECT old.step + 1 AS step, new.node IS NULL AS is_dropped,
           NOT is_dropped AND new.cls IS DISTINCT FROM old.cls AS is_changed
    FROM labels old LEFT JOIN labels new ON new.node = old.node AND new.step = old.step + 1
)
SELECT n::INT AS step,
       (SELECT count(*) FROM labels WHERE labels.step = n) AS labelled,
       (SELECT count(*) FROM moves WHERE moves.step = n AND is_changed) AS changed,
       (SELECT count(*) FROM moves WHERE moves.step = n AND is_dropped) AS dropped,
       (SELECT count(*) FROM sizes WHERE sizes.step = n) AS classes,
       (SELECT coalesce(max(size), 0) FROM sizes WHERE sizes.step = n) AS largest
FROM range(1, 11) steps(n)
"""

OSCILLATING_NODES = f"""
WITH RECURSIVE {SENSE_EDGES}, {voting_history_cte("labels", "sense_edges", _SINGLETON_LABELS)}
SELECT node, z.cls AS cls_even, y.cls AS cls_odd
FROM labels x JOIN labels y USING (node) JOIN labels z USING (node)
WHERE x.step = 8 AND y.step = 9 AND z.step = 10
  AND z.cls IS NOT DISTINCT FROM x.cls AND z.cls IS DISTINCT FROM y.cls
"""

WEIGHTING_AGREEMENT = f"""
WITH RECURSIVE {SENSE_EDGES}, {_DAMPED_EDGES}, {voting_history_cte("by_top", "sense_edges", _SINGLETON_LABELS)},
{voting_history_cte("by_log", "log_edges", _SINGLETON_LABELS)}, {voting_history_cte("by_nolog", "nolog_edges", _SINGLETON_LABELS)},
labels AS (
    SELECT * FROM (SELECT 'TOP' AS weighting, * FROM by_top
                   UNION ALL SELECT 'DIST_LOG', * FROM by_log
                   UNION ALL SELECT 'DIST_NOLOG', * FROM by_nolog)
    WHERE step = 10
),
mates AS (
    SELECT a.weighting AS weighting_a, b.weighting AS weighting_b,
           count(*) OVER (PARTITION BY a.weighting, b.weighting, a.cls) - 1 AS in_a,
           count(*) OVER (PARTITION BY a.weighting, b.weighting, b.cls) - 1 AS in_b,
           count(*) OVER (PARTITION BY a.weighting, b.weighting, a.cls, b.cls) - 1 AS in_both
    FROM labels a JOIN labels b ON a.node = b.node
)
SELECT weighting_a, weighting_b, count(in_a) AS nodes,
       coalesce(sum(in_a) // 2, 0)::BIGINT AS pairs_a,
       coalesce(sum(in_b) // 2, 0)::BIGINT AS pairs_b,
       coalesce(sum(in_both) // 2, 0)::BIGINT AS pairs_both
FROM (VALUES ('DIST_LOG', 'DIST_NOLOG'), ('DIST_LOG', 'TOP'), ('DIST_NOLOG', 'TOP'))
    compared(weighting_a, weighting_b)
LEFT JOIN mates USING (weighting_a, weighting_b)
GROUP BY weighting_a, weighting_b
"""

CLASS_SPREAD = f"""
WITH RECURSIVE {SENSE_EDGES},
positive AS (SELECT * FROM sense_edges WHERE weight > 0),
spread(node, cls, round_no) USING KEY (node) AS (
    (SELECT v, cls, 0 FROM start_classes
     WHERE cls IS NOT NULL QUALIFY count(*) OVER (PARTITION BY cls) >= 2)
    UNION ALL
    (SELECT u, cls, round_no + 1
     FROM spread JOIN positive ON v = node
     WHERE u NOT IN (SELECT node FROM recurring.spread)
     GROUP BY u, cls, round_no
     QUALIFY row_number() OVER (PARTITION BY u ORDER BY round(sum(weight), 9) DESC, cls) = 1)
)
SELECT *
FROM (SELECT v AS node FROM start_classes UNION SELECT unnest([u, v]) FROM positive)
LEFT JOIN spread USING (node)
"""

OVERSIZED_CLASS_SPLIT = f"""
WITH RECURSIVE {SENSE_EDGES},
members AS (
    SELECT v AS member, cls AS old_cls FROM start_classes
    WHERE cls IS NOT NULL QUALIFY count(*) OVER (PARTITION BY cls) > 8
),
inside AS (
    SELECT u, v, weight
    FROM sense_edges JOIN members s ON s.member = u JOIN members t ON t.member = v
    WHERE s.old_cls = t.old_cls
),
{voting_history_cte("labels", "inside", "SELECT member, member AS cls FROM members")}
SELECT member AS node, old_cls, min(member) OVER same AS piece, count(*) OVER same AS piece_size
FROM members LEFT JOIN labels ON labels.node = member AND step = 10
WINDOW same AS (PARTITION BY old_cls, cls, CASE WHEN step IS NULL THEN member END)
"""

CLUSTER_QUALITY = f"""
WITH {SENSE_EDGES},
used AS (
    SELECT s.cls AS source, t.cls AS target, weight
    FROM sense_edges e JOIN start_classes s ON s.v = e.u JOIN start_classes t ON t.v = e.v
    WHERE weight > 0 AND s.cls IS NOT NULL AND t.cls IS NOT NULL
),
classes AS (
    SELECT cls, count(*) AS nodes,
           (SELECT coalesce(sum(weight), 0) FROM used WHERE source = cls) AS out_weight,
           (SELECT coalesce(sum(weight), 0) FROM used WHERE target = cls) AS in_weight,
           (SELECT coalesce(sum(weight), 0) FROM used WHERE source = cls AND target = cls)
               AS inner_weight
    FROM start_classes WHERE cls IS NOT NULL GROUP BY cls
)
SELECT *, inner_weight / nullif(out_weight, 0) AS cohesion,
       inner_weight / (SELECT sum(weight) FROM used)
           - out_weight * in_weight / (SELECT sum(weight) ** 2 FROM used) AS modularity
FROM classes
"""

CLUSTER_HIERARCHY = f"""
WITH RECURSIVE {SENSE_EDGES}, {voting_history_cte("labels", "sense_edges", _SINGLETON_LABELS)},
classes AS MATERIALIZED (SELECT node, cls FROM labels WHERE step = 10 AND cls IS NOT NULL),
bridges AS MATERIALIZED (
    SELECT s.cls AS u, t.cls AS v, weight
    FROM sense_edges e JOIN classes s ON s.node = e.u JOIN classes t ON t.node = e.v
    WHERE s.cls <> t.cls
),
{voting_history_cte("fields", "bridges", "SELECT DISTINCT u, u AS cls FROM bridges")}
SELECT c.node, c.cls, coalesce(f.cls, c.cls) AS field
FROM classes c LEFT JOIN fields f ON f.node = c.cls AND f.step = 10
"""
