"""DuckDB SQL reference implementations of the graph queries."""

from synweave.queries.inputs_sql import (
    EDITED_GRAPH,
    SENSE_EDGES,
    WORD_GRAPH,
    WORD_LINKS,
)

ONE_WAY_EDGES = """
WITH pairs AS (
    SELECT src, dst, count(*) AS copies FROM word_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY ALL
)
SELECT *, dst NOT IN (SELECT src FROM pairs) AS dead_end
FROM pairs p WHERE NOT EXISTS (FROM pairs r WHERE r.src = p.dst AND r.dst = p.src)
"""

REPEATED_EDGES_COLLAPSE = f"""
WITH {WORD_GRAPH}
SELECT src, dst, count(*) AS copies, round(sum(weight), 6) AS weight_sum,
       max(weight) AS weight_max, count(DISTINCT weight) > 1 AS conflicting
FROM word_graph GROUP BY src, dst
"""

EDGE_CHANGES_MERGE = f"WITH {EDITED_GRAPH} SELECT * FROM edited"

WORD_DEGREES = f"""
WITH {WORD_GRAPH}
SELECT word, coalesce(leaving, 0) AS out_degree, coalesce(reaching, 0) AS in_degree,
       coalesce(targets, 0) AS neighbours, round(coalesce(total, 0), 6) AS out_weight
FROM (SELECT src AS word, count(*) AS leaving, count(DISTINCT dst) AS targets, sum(weight) AS total
      FROM word_graph GROUP BY src)
FULL JOIN (SELECT dst AS word, count(*) AS reaching FROM word_graph GROUP BY dst) USING (word)
"""

EDGE_REWEIGHT = f"""
WITH {WORD_GRAPH}
SELECT src, dst, target_degree, weight AS weight_top, weight / ln(target_degree + 1) AS weight_log,
       weight / target_degree AS weight_nolog
FROM word_graph
JOIN (SELECT src AS dst, count(*) AS target_degree FROM word_graph GROUP BY src) USING (dst)
"""

WORD_COMPONENTS = f"""
WITH RECURSIVE {WORD_LINKS},
reached(word, component) USING KEY (word) AS (
    SELECT DISTINCT word, word FROM (SELECT unnest([src, dst]) AS word FROM word_edges)
    WHERE word IS NOT NULL
    UNION ALL
    SELECT b, min(r.component)
    FROM reached r JOIN links ON a = r.word JOIN recurring.reached known ON known.word = b
    WHERE r.component < known.component GROUP BY b
)
SELECT word, component, count(*) OVER (PARTITION BY component) AS size FROM reached
"""

ADJACENCY_LISTS = f"""
WITH {SENSE_EDGES}
SELECT u, count(*) AS degree, list(struct_pack(v, weight) ORDER BY v, weight) AS targets
FROM sense_edges GROUP BY u
"""

ADJACENCY_PAGES = f"""
WITH {SENSE_EDGES}
SELECT u, page_no, list(struct_pack(v, weight, copies) ORDER BY v, weight) AS targets
FROM (SELECT u, v, weight, count(*) AS copies,
             (row_number() OVER (PARTITION BY u ORDER BY v, weight) - 1) // 100 AS page_no
      FROM sense_edges GROUP BY u, v, weight)
GROUP BY u, page_no
"""
