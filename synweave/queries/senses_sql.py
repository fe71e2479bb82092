"""The sense inventory queries in DuckDB SQL."""

from synweave.queries.inputs_sql import CHOSEN_SENSES, CONTEXTS, TAGGED_USAGES

SENSE_INVENTORY = f"""
WITH {CONTEXTS}
SELECT word, count(*) AS sense_count,
       list(struct_pack(sense_no, context) ORDER BY sense_no) AS senses
FROM (SELECT word, sense_no, list(struct_pack(neighbour, weight) ORDER BY neighbour) AS context
      FROM contexts GROUP BY word, sense_no)
GROUP BY word
"""

POLYSEMY_COUNTS = f"""
WITH {CONTEXTS}
SELECT senses_per_word, count(DISTINCT word) AS words, count(*) AS senses,
       sum(size)::BIGINT AS entries, max(size) AS largest_context,
       count(*) FILTER (size = 1) AS single_contexts
FROM (SELECT word, count(*) AS size, count(*) OVER (PARTITION BY word) AS senses_per_word
      FROM contexts GROUP BY word, sense_no)
GROUP BY senses_per_word
"""

CONTEXT_COSINES = f"WITH {CHOSEN_SENSES} SELECT * EXCLUDE (weight) FROM cosines"

SENSE_GRAPH = f"WITH {CHOSEN_SENSES} SELECT * FROM chosen"

SENSE_GRAPH_PLAIN_CONTEXT = f"""
WITH {CONTEXTS},
products AS (
    SELECT e.word, e.sense_no, e.neighbour, c.sense_no AS neighbour_sense,
           sum(p.weight * c.weight) AS product
    FROM contexts e
    JOIN contexts p ON p.word = e.word AND p.sense_no = e.sense_no
    JOIN contexts c ON c.word = e.neighbour AND c.neighbour = p.neighbour
    GROUP BY ALL
),
candidates AS (
    SELECT e.word, e.sense_no, e.neighbour, s.sense_no AS neighbour_sense, e.weight,
           e.length * s.length AS lengths
    FROM contexts e JOIN senses s ON s.word = e.neighbour WHERE e.length > 0 AND s.length > 0
)
SELECT word, sense_no, neighbour, neighbour_sense, weight,
       round(coalesce(product, 0) / lengths, 9) AS cosine
FROM candidates LEFT JOIN products USING (word, sense_no, neighbour, neighbour_sense)
WHERE cosine > -1
QUALIFY row_number() OVER (
    PARTITION BY word, sense_no, neighbour ORDER BY cosine DESC, neighbour_sense) = 1
"""

UNRESOLVED_NEIGHBOURS = f"""
WITH {CHOSEN_SENSES}
SELECT e.word, e.sense_no, e.neighbour, count(s.word) AS candidates,
       CASE WHEN candidates = 0 THEN 'no_senses' WHEN max(s.length) = 0 THEN 'zero_contexts'
            ELSE 'no_similarity' END AS reason
FROM (FROM contexts ANTI JOIN chosen USING (word, sense_no, neighbour)) e
LEFT JOIN senses s ON s.word = e.neighbour
GROUP BY e.word, e.sense_no, e.neighbour
"""

STAGE_COUNTS = f"""
WITH {CHOSEN_SENSES}
SELECT (SELECT count(*) FROM sense_contexts
        WHERE word IS NULL OR sense_no IS NULL OR neighbour IS NULL
           OR weight IS NULL OR NOT isfinite(weight)) AS skipped_rows,
       (SELECT count(DISTINCT word) FROM senses) AS words,
       (SELECT count(*) FROM senses) AS senses,
       (SELECT count(*) FROM contexts) AS entries,
       (SELECT count(*) FROM chosen) AS links,
       (SELECT count(*) FROM contexts ANTI JOIN chosen USING (word, sense_no, neighbour))
           AS unresolved,
       (SELECT count(*) FROM senses ANTI JOIN chosen USING (word, sense_no)) AS unlinked_senses,
       (SELECT count(*) FROM chosen x ANTI JOIN chosen y
            ON y.word = x.neighbour AND y.sense_no = x.neighbour_sense
           AND y.neighbour = x.word AND y.neighbour_sense = x.sense_no) AS one_way_links
"""

DUPLICATE_SENSES_MERGE = f"""
WITH RECURSIVE {CONTEXTS},
alike AS MATERIALIZED (
    SELECT x.word, x.sense_no AS a, y.sense_no AS b
    FROM contexts x JOIN contexts y USING (word, neighbour)
    WHERE x.length > 0 AND y.length > 0
    GROUP BY x.word, a, b, x.length, y.length
    HAVING round(sum(x.weight * y.weight) / (x.length * y.length), 9) >= 0.7
),
reached(word, sense_no, other) AS (
    SELECT word, sense_no, sense_no FROM senses
    UNION
    SELECT r.word, sense_no, b FROM reached r JOIN alike ON alike.word = r.word AND a = other
)
SELECT word, sense_no, min(other) AS merged_no, count(*) AS group_size FROM reached GROUP BY ALL
"""

SIMILAR_SENSES = f"""
WITH {CONTEXTS}
SELECT x.word AS word_a, x.sense_no AS sense_a, y.word AS word_b, y.sense_no AS sense_b,
       sum(x.weight * y.weight) / (x.length * y.length) AS cosine
FROM probes x JOIN probes y ON x.neighbour = y.neighbour AND x.word < y.word
GROUP BY word_a, sense_a, word_b, sense_b, x.length, y.length
HAVING count(*) >= 2 AND round(cosine, 9) >= 0.8
"""

USAGE_DISAMBIGUATION = (
    f"WITH {TAGGED_USAGES} SELECT usage_id, word, sense_no, cosine FROM tagged"
)

DISAMBIGUATION_ACCURACY = f"""
WITH {TAGGED_USAGES},
firsts AS (SELECT word, min(sense_no) AS first_sense FROM senses GROUP BY word)
SELECT word, count(*) AS tagged, count(sense_no) AS answered,
       count(*) FILTER (tagged_sense = sense_no) AS correct,
       count(*) FILTER (tagged_sense = first_sense) AS baseline_correct,
       correct / count(*) AS accuracy
FROM tagged LEFT JOIN firsts USING (word)
WHERE word IS NOT NULL AND tagged_sense IS NOT NULL GROUP BY word
"""
