"""DuckDB SQL reference implementation of the induction query that needs no sequential updates."""

from synweave.queries.inputs_sql import CHOSEN_SENSES, voting_history_cte

SYNSETS_FROM_INVENTORY = f"""
WITH RECURSIVE {CHOSEN_SENSES},
nodes AS (SELECT word, sense_no, row_number() OVER (ORDER BY word, sense_no) AS node FROM senses),
edges AS MATERIALIZED (
    SELECT s.node AS u, t.node AS v, weight
    FROM chosen c
    JOIN nodes s ON s.word = c.word AND s.sense_no = c.sense_no
    JOIN nodes t ON t.word = c.neighbour AND t.sense_no = c.neighbour_sense
),
{voting_history_cte("labels", "edges", "SELECT node, node AS cls FROM nodes")}
SELECT row_number() OVER (ORDER BY size DESC, words) - 1 AS synset_id, size, words
FROM (SELECT count(*) AS size, list(word ORDER BY word) AS words
      FROM labels JOIN nodes USING (node) WHERE step = 10 GROUP BY cls)
"""
