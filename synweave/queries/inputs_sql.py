"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

WORD_GRAPH = """
word_graph AS (
    SELECT src, dst, weight FROM word_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND isfinite(weight)
)"""

# Includes both directions of every link.
WORD_LINKS = """
links AS (
    SELECT src AS a, dst AS b FROM word_edges WHERE src <> dst
    UNION
    SELECT dst, src FROM word_edges WHERE src <> dst
)"""

DELIVERED_EDGES = """
parsed AS (
    SELECT line_id, dict_name, string_split(line, chr(9)) AS fields,
           fields[1] AS src, fields[2] AS dst,
           CASE WHEN regexp_full_match(
                    fields[3], ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                THEN try_cast(trim(fields[3]) AS DOUBLE) END AS weight
    FROM edge_lines
),
delivered AS (SELECT * FROM parsed WHERE isfinite(weight))"""

VALID_CHANGES = """
changes AS (
    SELECT DISTINCT * FROM edge_changes
    WHERE src IS NOT NULL AND dst IS NOT NULL AND changed_at IS NOT NULL
      AND (op = 'delete' OR (op = 'upsert' AND isfinite(weight)))
),
deciding AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1
)"""

EDITED_GRAPH = f"""{WORD_GRAPH}, {VALID_CHANGES},
edited AS (
    SELECT src, dst, max(weight) AS weight, NULL::BIGINT AS change_id
    FROM word_graph ANTI JOIN deciding USING (src, dst) GROUP BY src, dst
    UNION ALL
    SELECT src, dst, weight, change_id FROM deciding WHERE op = 'upsert'
)"""

SENSE_EDGES = """
sense_edges AS (
    SELECT u, v, weight FROM sense_links WHERE u IS NOT NULL AND v IS NOT NULL AND isfinite(weight)
)"""

CONTEXTS = """
contexts AS (
    SELECT word, sense_no, neighbour, max(weight) AS weight,
           sqrt(sum(max(weight) ** 2) OVER (PARTITION BY word, sense_no)) AS length
    FROM sense_contexts
    WHERE word IS NOT NULL AND sense_no IS NOT NULL AND neighbour IS NOT NULL AND isfinite(weight)
    GROUP BY word, sense_no, neighbour
),
senses AS (SELECT DISTINCT word, sense_no, length FROM contexts),
probes AS (
    SELECT *, sqrt(sum(weight ** 2) OVER (PARTITION BY word, sense_no)) AS length
    FROM (SELECT word, sense_no, neighbour, weight FROM contexts WHERE neighbour <> word
          UNION ALL
          SELECT word, sense_no, word, 1 FROM senses)
)"""

CHOSEN_SENSES = f"""{CONTEXTS},
cosines AS (
    SELECT e.word, e.sense_no, e.neighbour, c.sense_no AS neighbour_sense, e.weight,
           count(*) AS shared, sum(p.weight * c.weight) / (p.length * c.length) AS cosine
    FROM contexts e
    JOIN probes p ON p.word = e.word AND p.sense_no = e.sense_no
    JOIN contexts c ON c.word = e.neighbour AND c.neighbour = p.neighbour AND c.length > 0
    GROUP BY e.word, e.sense_no, e.neighbour, c.sense_no, e.weight, p.length, c.length
    HAVING round(cosine, 9) > 0
),
chosen AS (
    SELECT * EXCLUDE (shared) FROM cosines
    QUALIFY row_number() OVER (
        PARTITION BY word, sense_no, neighbour ORDER BY round(cosine, 9) DESC, neighbour_sense) = 1
)"""

TAGGED_USAGES = f"""{CONTEXTS},
usages AS (SELECT DISTINCT * FROM word_usages),
vectors AS (
    SELECT *, sqrt(sum(n ** 2) OVER (PARTITION BY usage_id)) AS length
    FROM (SELECT usage_id, word, token, count(*) AS n
          FROM (SELECT usage_id, word, unnest(tokens) AS token FROM usages)
          WHERE token <> word GROUP BY ALL
          UNION ALL
          SELECT usage_id, word, word, 1 FROM usages)
),
tags AS (
    SELECT usage_id, c.sense_no, sum(n * c.weight) / (v.length * c.length) AS cosine
    FROM vectors v JOIN contexts c ON c.word = v.word AND c.neighbour = v.token AND c.length > 0
    GROUP BY usage_id, c.sense_no, v.length, c.length
    HAVING round(cosine, 9) > 0
    QUALIFY row_number() OVER (PARTITION BY usage_id ORDER BY round(cosine, 9) DESC, c.sense_no) = 1
),
tagged AS (SELECT * FROM usages LEFT JOIN tags USING (usage_id))"""

# Requires the ``links`` CTE. Lists the links among each word's neighbours, in both directions.
INNER_LINKS = """
degrees AS (SELECT a AS word, count(*) AS degree FROM links GROUP BY a),
walks AS MATERIALIZED (
    SELECT x.a AS word, x.b AS a, y.b, far_end
    FROM (SELECT a, b, if(s.degree <= t.degree, a, b) AS near_end,
                 if(s.degree <= t.degree, b, a) AS far_end
          FROM links JOIN degrees s ON s.word = a JOIN degrees t ON t.word = b) x
    JOIN links y ON y.a = near_end
),
inner_links AS MATERIALIZED (
    SELECT word, a, b FROM walks SEMI JOIN links z ON z.a = far_end AND z.b = walks.b
)"""

# Requires the ``links`` CTE and WITH RECURSIVE.
COMPONENT_SENSES = f"""{INNER_LINKS},
pieces(word, neighbour, sense) USING KEY (word, neighbour) AS (
    SELECT a, b, b FROM links
    UNION ALL
    SELECT i.word, i.b, min(p.sense)
    FROM pieces p
    JOIN inner_links i ON i.word = p.word AND i.a = p.neighbour
    JOIN recurring.pieces known ON known.word = i.word AND known.neighbour = i.b
    WHERE p.sense < known.sense GROUP BY i.word, i.b
)"""


def voting_history_cte(cte_name: str, edges_table: str, initial_labels_sql: str) -> str:
    """Build a recursive CTE ``cte_name(step, node, cls)`` for synchronous label propagation.

    The CTE runs ten steps, starting from the result of ``initial_labels_sql``.
    """
    return f"""
{cte_name}(step, node, cls) AS (
    SELECT 0, * FROM ({initial_labels_sql})
    UNION ALL
    SELECT step + 1, u, CASE WHEN total > -1 THEN cls END
    FROM (SELECT step, u, cls, round(sum(weight), 9) AS total
          FROM {cte_name} JOIN {edges_table} ON v = node WHERE step < 10 GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY u ORDER BY total DESC, cls NULLS FIRST) = 1
)"""
