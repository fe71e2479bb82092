"""The synset queries in DuckDB SQL."""

from synweave.queries.inputs_sql import WORD_LINKS

_RANKED_NODES_CTE = """
sized AS (
    SELECT v AS node, ((v % 1000 + 1000) % 1000)::INT AS sense_no,
           count(*) OVER (PARTITION BY cls) AS size, min(v) OVER (PARTITION BY cls) AS first_node
    FROM start_classes
),
ranked AS (
    SELECT dense_rank() OVER (ORDER BY size DESC, first_node) - 1 AS synset_id, size, node,
           coalesce(word, '?') AS word, sense_no
    FROM sized LEFT JOIN vocabulary ON word_id = (node - sense_no) // 1000
)"""

_MEMBERS_CTE = """
listed AS (
    SELECT *, list_filter(string_split(words, ', '), lambda piece: piece <> '') AS pieces
    FROM thesaurus
),
members AS (
    SELECT *, count(*) OVER (PARTITION BY synset_id) AS n
    FROM (SELECT DISTINCT synset_id, edition, unnest(pieces) AS word FROM listed)
)"""

SYNSET_EXPORT = f"""
WITH {_RANKED_NODES_CTE}
SELECT synset_id, size, string_agg(word, ', ' ORDER BY node) AS words FROM ranked GROUP BY ALL
"""

SYNSET_EXPORT_STREAMED = f"""
SELECT synset_id, size, strlen(concat_ws(chr(9), synset_id, size, words)) + 1 AS n_bytes
FROM ({SYNSET_EXPORT})
"""

SYNSET_MEMBERS = f"WITH {_RANKED_NODES_CTE} SELECT * FROM ranked"

CLUSTER_RANK_SLICE = f"""
WITH {_RANKED_NODES_CTE}
SELECT synset_id AS cluster_no, size, string_agg(word || sense_no, ', ' ORDER BY node) AS senses
FROM ranked WHERE synset_id BETWEEN 50 AND 59 GROUP BY ALL
"""

SYNSET_FILE_IMPORT = f"""
WITH {_MEMBERS_CTE}
SELECT synset_id, (generate_subscripts(pieces, 1) - 1)::INT AS word_no, edition,
       unnest(pieces) AS word, size IS NOT DISTINCT FROM len(pieces) AS size_ok
FROM listed
"""

SYNONYM_LOOKUP = f"""
WITH {_MEMBERS_CTE}
SELECT x.edition, x.word, list_sort(list(DISTINCT x.synset_id)) AS synset_ids,
       coalesce(list_sort(list(DISTINCT y.word) FILTER (y.word <> x.word)), []) AS synonyms
FROM members x JOIN members y USING (synset_id) GROUP BY x.edition, x.word
"""

SYNONYM_PAIRS = f"""
WITH {_MEMBERS_CTE}
SELECT x.edition, x.word, y.word AS synonym, count(*) AS synsets
FROM members x JOIN members y USING (synset_id) WHERE y.word <> x.word GROUP BY ALL
"""

SYNSET_PAIR_SCORES = f"""
WITH {_MEMBERS_CTE},
common AS (
    SELECT word FROM members WHERE edition = 1 INTERSECT SELECT word FROM members WHERE edition = 2
),
kept AS (SELECT * FROM members SEMI JOIN common USING (word)),
pairs AS (
    SELECT bool_or(x.edition = 1) AS is_old, bool_or(x.edition = 2) AS is_new
    FROM kept x JOIN kept y ON x.synset_id = y.synset_id AND x.word < y.word
    GROUP BY x.word, y.word
)
SELECT (SELECT count(*) FROM common) AS common_words,
       count(*) FILTER (is_old) AS old_pairs, count(*) FILTER (is_new) AS new_pairs,
       count(*) FILTER (is_old AND is_new) AS shared_pairs,
       shared_pairs / nullif(new_pairs, 0) AS pair_precision,
       shared_pairs / nullif(old_pairs, 0) AS pair_recall,
       2 * shared_pairs / nullif(old_pairs + new_pairs, 0) AS pair_f1
FROM pairs
"""

SYNSET_JUDGED_SCORES = f"""
WITH {_MEMBERS_CTE},
used AS (SELECT * FROM judged_pairs WHERE word_a <> word_b AND is_synonym IS NOT NULL),
known AS (
    SELECT x.edition, is_synonym, bool_or(x.synset_id = y.synset_id) AS predicted
    FROM used JOIN members x ON x.word = word_a
    JOIN members y ON y.word = word_b AND y.edition = x.edition
    GROUP BY x.edition, pair_id, is_synonym
)
SELECT edition, count(*) FILTER (predicted AND is_synonym) AS true_pos,
       count(*) FILTER (predicted AND NOT is_synonym) AS false_pos,
       (SELECT count(*) FROM used WHERE is_synonym) - true_pos AS false_neg,
       (SELECT count(*) FROM used WHERE NOT is_synonym) - false_pos AS true_neg,
       count(predicted) AS covered
FROM (SELECT DISTINCT edition FROM thesaurus) LEFT JOIN known USING (edition) GROUP BY edition
"""

SYNSET_ALIGNMENT = f"""
WITH {_MEMBERS_CTE},
best AS (
    SELECT x.synset_id, y.synset_id AS old_id, count(*) / (x.n + y.n - count(*)) AS overlap
    FROM members x JOIN members y USING (word) WHERE x.edition = 2 AND y.edition = 1
    GROUP BY x.synset_id, y.synset_id, x.n, y.n HAVING overlap >= 0.5
    QUALIFY row_number() OVER (PARTITION BY x.synset_id ORDER BY overlap DESC, old_id) = 1
)
SELECT *, CASE WHEN overlap = 1 THEN 'same' WHEN overlap < 1 THEN 'changed' ELSE 'new' END AS status
FROM (SELECT DISTINCT synset_id FROM members WHERE edition = 2) LEFT JOIN best USING (synset_id)
"""

_SUPPORT_CTE = f"""{_MEMBERS_CTE}, {WORD_LINKS},
supported AS (
    SELECT synset_id, b AS word, count(*) AS support, n
    FROM members JOIN links ON a = members.word GROUP BY synset_id, b, n
)"""

SYNSET_COHESION = f"""
WITH {_SUPPORT_CTE}
SELECT synset_id, n AS members, (coalesce(sum(support), 0) // 2)::BIGINT AS links,
       coalesce(sum(support), 0) / nullif(n * (n - 1), 0) AS density,
       n - count(support) AS strays,
       first(word ORDER BY support DESC NULLS LAST, word) AS head_word
FROM members LEFT JOIN supported USING (synset_id, word, n) GROUP BY synset_id, n
"""

SYNSET_EXPANSION = f"""
WITH {_SUPPORT_CTE}
SELECT synset_id, word, support, n AS members
FROM supported ANTI JOIN members USING (synset_id, word) WHERE support >= 2 AND 2 * support > n
"""
