"""The vocabulary queries in DuckDB SQL."""

from synweave.queries.inputs_sql import DELIVERED_EDGES, SENSE_EDGES, WORD_GRAPH

# DuckDB lower-cases letter by letter, so this differs for a final capital sigma and a dotted I.
SPELLING_VARIANTS = r"""
SELECT word, folded, mentions,
       first(word) OVER (PARTITION BY folded ORDER BY mentions DESC, word) AS preferred
FROM (SELECT word, count(*) AS mentions,
             nfc_normalize(lower(trim(regexp_replace(word, '[\pZ\t-\r\x{85}]+', ' ', 'g'))))
                 AS folded
      FROM (SELECT unnest([src, dst]) AS word FROM word_edges)
      WHERE word IS NOT NULL GROUP BY word)
QUALIFY count(*) OVER (PARTITION BY folded) > 1
"""

WORD_NUMBERING = f"""
WITH {DELIVERED_EDGES}
SELECT word, row_number() OVER (ORDER BY min([line_id, field])) - 1 AS word_id
FROM (SELECT line_id, unnest([src, dst]) AS word, unnest([0, 1]) AS field FROM delivered)
GROUP BY word
"""

VOCABULARY_EXTEND = """
SELECT word, word_id AS old_id, word_id FROM vocabulary
UNION ALL
SELECT word, NULL,
       (SELECT coalesce(max(word_id), -1) FROM vocabulary) + row_number() OVER (ORDER BY word)
FROM (SELECT unnest([src, dst]) AS word FROM word_edges EXCEPT SELECT word FROM vocabulary)
WHERE word IS NOT NULL
"""

EDGES_ENCODE = f"""
WITH {WORD_GRAPH}
SELECT s.word_id AS u, t.word_id AS v, weight
FROM word_graph JOIN vocabulary s ON s.word = src JOIN vocabulary t ON t.word = dst
"""

SENSE_IDS_PACK = """
SELECT DISTINCT word, sense_no,
       CASE WHEN word_id IS NULL THEN 'unknown_word'
            WHEN sense_no NOT BETWEEN 0 AND 999 THEN 'out_of_range' ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN word_id * 1000 + sense_no END AS sense_id
FROM sense_contexts LEFT JOIN vocabulary USING (word)
WHERE word IS NOT NULL AND sense_no IS NOT NULL
"""

SENSE_LINKS_DECODE = f"""
WITH {SENSE_EDGES}
SELECT u, v, weight, s.word AS u_word, u_sense, t.word AS v_word, v_sense
FROM (SELECT *, ((u % 1000 + 1000) % 1000)::INT AS u_sense,
             ((v % 1000 + 1000) % 1000)::INT AS v_sense
      FROM sense_edges)
LEFT JOIN vocabulary s ON s.word_id = (u - u_sense) // 1000
LEFT JOIN vocabulary t ON t.word_id = (v - v_sense) // 1000
"""
