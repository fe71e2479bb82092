"""The final state of each streaming job after consuming all its input, in DuckDB SQL."""

from synweave.queries.inputs_sql import (
    COMPONENT_SENSES,
    DELIVERED_EDGES,
    EDITED_GRAPH,
    TAGGED_USAGES,
    VALID_CHANGES,
)

STREAM_EDGE_INGEST = f"""
WITH {DELIVERED_EDGES}
SELECT src, dst, count(*) AS lines, round(sum(weight), 6) AS weight FROM delivered GROUP BY src, dst
"""

STREAM_EDGE_STATE = f"""
WITH {VALID_CHANGES}
SELECT src, dst, weight, timezone('UTC', changed_at) AS changed_at, change_id
FROM deciding WHERE op = 'upsert'
"""

STREAM_WORD_DEGREES = f"""
WITH {VALID_CHANGES},
dated AS (SELECT *, timezone('UTC', changed_at)::DATE AS day FROM changes),
days AS (SELECT src AS word, day, count(*) AS edits FROM dated GROUP BY ALL)
SELECT word, day, edits AS changes, count(*) FILTER (last_op = 'upsert') AS out_degree
FROM (SELECT word, days.day, edits, last(op ORDER BY changed_at, change_id) AS last_op
      FROM days JOIN dated ON src = word AND dated.day <= days.day
      GROUP BY word, days.day, edits, dst)
GROUP BY word, day, edits
"""

STREAM_MISSING_REVERSE = f"""
WITH {VALID_CHANGES}
SELECT change_id, src, dst, op, timezone('UTC', changed_at) AS changed_at
FROM changes c
WHERE NOT EXISTS (
    FROM changes m
    WHERE m.src = c.dst AND m.dst = c.src AND m.op = c.op
      AND abs(epoch_us(m.changed_at) - epoch_us(c.changed_at)) <= 3600000000)
"""

STREAM_SENSE_COUNTS = f"""
WITH {TAGGED_USAGES}
SELECT timezone('UTC', seen_at)::DATE AS day, word, sense_no, count(*) AS usages
FROM tagged WHERE seen_at IS NOT NULL AND sense_no IS NOT NULL GROUP BY ALL
"""

STREAM_SENSE_UPKEEP = f"""
WITH RECURSIVE {EDITED_GRAPH},
links AS (
    SELECT src AS a, dst AS b FROM edited WHERE src <> dst
    UNION
    SELECT dst, src FROM edited WHERE src <> dst
),
{COMPONENT_SENSES}
SELECT word, sum(size)::BIGINT AS neighbours, count(*) AS senses, max(size) AS largest_sense
FROM (SELECT word, count(*) AS size FROM pieces GROUP BY word, sense) GROUP BY word
"""
