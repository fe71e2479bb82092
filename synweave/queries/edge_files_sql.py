"""DuckDB SQL reference implementations of the edge file queries."""

from synweave.queries.inputs_sql import DELIVERED_EDGES, WORD_GRAPH

EDGE_FILE_INGEST = (
    f"WITH {DELIVERED_EDGES} SELECT dict_name, src, dst, weight FROM delivered"
)

EDGE_FILE_SYMMETRY = f"""
WITH {DELIVERED_EDGES}
SELECT (SELECT count(*) FROM delivered) AS edges,
       (SELECT count(*) FROM parsed WHERE isfinite(weight) IS NOT TRUE) AS malformed,
       count(*) AS one_way,
       (SELECT count(*) FROM (SELECT dst FROM delivered EXCEPT SELECT src FROM delivered))
           AS dead_ends,
       count(*) = 0 AS "symmetric"
FROM (SELECT src, dst FROM delivered EXCEPT SELECT dst, src FROM delivered)
"""

EDGE_FILE_AUDIT = f"""
WITH {DELIVERED_EDGES},
marked AS (
    SELECT *, coalesce(isfinite(weight), false) AS ok,
           EXISTS (FROM delivered r
                   WHERE r.dict_name = p.dict_name AND r.src = p.dst AND r.dst = p.src) AS reversed
    FROM parsed p
)
SELECT dict_name, count(*) AS lines,
       count(*) FILTER (len(fields) < 3) AS too_short,
       count(*) FILTER (len(fields) >= 3 AND NOT ok) AS bad_weight,
       count(*) FILTER (ok AND len(fields) > 3) AS extra_fields,
       count(*) FILTER (ok AND src = dst) AS loops,
       count(*) FILTER (ok AND weight <= 0) AS non_positive,
       count(*) FILTER (ok) - count(DISTINCT (src, dst)) FILTER (ok) AS repeats,
       count(DISTINCT (src, dst)) FILTER (ok AND NOT reversed) AS one_way,
       too_short = 0 AND bad_weight = 0 AND one_way = 0 AS runnable
FROM marked GROUP BY dict_name
"""

GRAPH_DIFF = f"""
WITH {WORD_GRAPH}, {DELIVERED_EDGES}
SELECT src, dst,
       CASE WHEN old_weight IS NULL THEN 'added' WHEN new_weight IS NULL THEN 'removed'
            ELSE 'reweighted' END AS change,
       old_weight, new_weight
FROM (SELECT src, dst, max(weight) AS old_weight FROM word_graph GROUP BY ALL)
FULL JOIN (SELECT src, dst, max(weight) AS new_weight FROM delivered GROUP BY ALL) USING (src, dst)
WHERE old_weight IS DISTINCT FROM new_weight
"""

DICTIONARY_COUNT_GRAPH = f"""
WITH {DELIVERED_EDGES},
listed AS (SELECT dict_name, src, dst FROM delivered WHERE weight > 0 AND src <> dst)
SELECT src, dst, count(*) AS weight
FROM (FROM listed UNION SELECT dict_name, dst, src FROM listed) GROUP BY ALL
"""

EDGES_SYMMETRISE = f"""
WITH {WORD_GRAPH}
SELECT src, dst, max(weight) AS weight, bool_and(turned) AS added
FROM (SELECT *, false AS turned FROM word_graph
      UNION ALL
      SELECT dst, src, weight, true FROM word_graph)
GROUP BY ALL
"""

COOCCURRENCE_EDGES = """
WITH adjacent AS (
    SELECT tokens[i] AS src, tokens[i + 1] AS dst
    FROM (SELECT tokens, generate_subscripts(tokens, 1) AS i
          FROM (SELECT DISTINCT * FROM word_usages))
    WHERE src <> dst AND src <> '' AND dst <> ''
)
SELECT src, dst, count(*) AS weight
FROM (FROM adjacent UNION ALL SELECT dst, src FROM adjacent) GROUP BY ALL HAVING count(*) >= 3
"""
