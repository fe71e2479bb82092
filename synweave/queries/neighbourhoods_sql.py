"""DuckDB SQL reference implementations of the neighbourhood queries."""

from synweave.queries.inputs_sql import (
    COMPONENT_SENSES,
    INNER_LINKS,
    VALID_CHANGES,
    WORD_GRAPH,
    WORD_LINKS,
)

EGO_GRAPHS = f"""
WITH {WORD_GRAPH},
members AS (SELECT DISTINCT src AS ego, dst AS member FROM word_graph),
inside AS (
    SELECT m.ego, m.member, dst AS target, weight
    FROM members m JOIN word_graph ON src = m.member
    JOIN members t ON t.ego = m.ego AND t.member = dst
)
SELECT * FROM members LEFT JOIN inside USING (ego, member)
"""

EGO_GRAPHS_STRONGEST = f"""
WITH {WORD_GRAPH},
pairs AS (SELECT src, dst, max(weight) AS weight FROM word_graph WHERE src <> dst GROUP BY ALL),
members AS (
    SELECT src AS ego, dst AS member,
           (row_number() OVER (PARTITION BY src ORDER BY weight DESC, dst))::INT AS member_rank,
           weight
    FROM pairs QUALIFY member_rank <= 20
),
inside AS (
    SELECT m.ego, m.member, list(t.member ORDER BY t.member) AS found
    FROM members m JOIN members t ON t.ego = m.ego
    SEMI JOIN pairs ON src = m.member AND dst = t.member
    GROUP BY ALL
)
SELECT members.*, coalesce(found, []) AS targets FROM members LEFT JOIN inside USING (ego, member)
"""

EGO_PROFILE = f"""
WITH {WORD_LINKS}, {INNER_LINKS},
closing(a, b, triangles) AS (SELECT word, a, count(*) FROM inner_links GROUP BY ALL)
SELECT a AS word, count(*) AS neighbours,
       (coalesce(sum(triangles), 0) // 2)::BIGINT AS inner_links,
       count(*) - count(triangles) AS isolated,
       2 * inner_links / nullif(neighbours * (neighbours - 1), 0) AS density
FROM links LEFT JOIN closing USING (a, b) GROUP BY a
"""

EGO_COMPONENT_SENSES = f"""
WITH RECURSIVE {WORD_LINKS}, {COMPONENT_SENSES}
SELECT *, count(*) OVER (PARTITION BY word, sense) AS sense_size FROM pieces
"""

LINKED_WORD_COSINE = f"""
WITH {WORD_GRAPH},
pairs AS (
    SELECT src, dst, max(weight) AS weight FROM word_graph
    WHERE src <> dst AND weight > 0 GROUP BY ALL
),
vectors AS (
    SELECT *, sqrt(sum(weight ** 2) OVER (PARTITION BY src)) AS length
    FROM (FROM pairs UNION SELECT src, src, 1 FROM pairs UNION SELECT dst, dst, 1 FROM pairs)
),
walks AS MATERIALIZED (
    SELECT e.src, e.dst, longer, x.dst AS item, x.weight / x.length AS value
    FROM (SELECT p.src, p.dst, if(s.length <= t.length, p.src, p.dst) AS shorter,
                 if(s.length <= t.length, p.dst, p.src) AS longer
          FROM pairs p
          JOIN vectors s ON s.src = p.src AND s.dst = p.src
          JOIN vectors t ON t.src = p.dst AND t.dst = p.dst) e
    JOIN vectors x ON x.src = shorter
)
SELECT w.src, w.dst, count(*) FILTER (item NOT IN (w.src, w.dst)) AS shared,
       sum(value * y.weight / y.length) AS cosine
FROM walks w JOIN vectors y ON y.src = longer AND y.dst = item
GROUP BY w.src, w.dst
"""

# Exclude the highest-degree node from candidate generation and add its contribution afterwards.
# No pair is missed, since a pair with two common neighbours has at least one besides that node.
SYNONYM_SUGGESTIONS = f"""
WITH {WORD_LINKS},
spokes AS (SELECT *, count(*) OVER (PARTITION BY a) AS degree FROM links),
hub AS (SELECT * FROM spokes WHERE a = (SELECT arg_max(a, degree) FROM spokes)),
met AS (
    SELECT x.b AS word_a, y.b AS word_b, count(*) AS others, sum(1 / x.degree) AS allocated
    FROM (FROM spokes ANTI JOIN hub USING (a)) x JOIN links y ON y.a = x.a AND x.b < y.b
    GROUP BY x.b, y.b
)
SELECT word_a, word_b, others + (y.b IS NOT NULL)::INT AS shared,
       allocated + coalesce(1 / y.degree, 0) AS score
FROM met LEFT JOIN hub x ON x.b = word_a LEFT JOIN hub y ON y.b = word_b AND y.a = x.a
ANTI JOIN links z ON z.a = word_a AND z.b = word_b
WHERE shared >= 2 AND round(score, 9) >= 0.3
"""

STALE_EGO_WORDS = f"""
WITH {WORD_GRAPH}, {VALID_CHANGES},
members AS (SELECT src, dst FROM word_graph UNION SELECT src, dst FROM deciding)
SELECT word, count(*) FILTER (own) AS own_pairs, count(*) FILTER (NOT own) AS inner_pairs
FROM (SELECT src AS word, true AS own FROM deciding
      UNION ALL
      SELECT x.src, false
      FROM deciding t JOIN members x ON x.dst = t.src
      JOIN members y ON y.src = x.src AND y.dst = t.dst)
GROUP BY word
"""
