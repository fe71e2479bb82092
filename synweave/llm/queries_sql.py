"""DuckDB equivalents of the ``queries`` that can be expressed in plain SQL."""

REPEATED_LINES = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
),
judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (dropped) AS n_dropped,
    sha256(
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')
    ) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

EXACT_DUPLICATES = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT
    doc_id,
    min(doc_id) OVER equal AS keep_id,
    count(*) OVER equal AS group_size,
    doc_id = min(doc_id) OVER equal AS kept,
    sha256(text) AS text_sha256
FROM texts
WINDOW equal AS (PARTITION BY text)
"""

TOP_COLLOCATIONS = r"""
WITH pieces AS MATERIALIZED (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
starts AS (
    SELECT lang, unnest([words[i:i + 3] FOR i IN range(1, len(words) + 1)]) AS w FROM pieces
),
occurrences AS (SELECT lang, unnest([w[:i] FOR i IN range(1, len(w) + 1)]) AS words FROM starts),
counts AS MATERIALIZED (
    SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL HAVING count(*) >= 30
),
cuts AS (SELECT *, unnest(range(1, len(words))) AS k FROM counts),
scored AS (
    SELECT c.lang, c.words, c.f AS a, head.f AS l, tail.f AS r,
        (2000000::HUGEINT * c.f // (head.f + tail.f))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
),
inside AS (
    SELECT lang, f, len(words) AS outer_words,
        unnest([words[1:2], words[2:3], words[3:4], words[1:3], words[2:4]]) AS part
    FROM counts
),
ranked AS (
    SELECT *, array_to_string(words, ' ') AS phrase FROM scored s
    WHERE NOT EXISTS (
        FROM inside i
        WHERE i.lang = s.lang AND i.part = s.words AND i.outer_words > len(s.words)
            AND 100 * i.f >= 80 * s.a
    )
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM ranked JOIN totals USING (lang)
QUALIFY rank <= 2000
"""
