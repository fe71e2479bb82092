"""Triangle enumeration, used to build ego graphs.

Each link is assigned to its lower-degree endpoint, and triangles are found by intersecting the
adjacency lists of linked nodes. A node with ``k`` neighbours of at least its own degree implies a
total degree of about ``k * k``, so no list is longer than the square root of twice the edge count.
Hubs have the shortest lists, and their neighbours are never paired with one another.

For ego graphs, nodes are also hash-partitioned into *cells*. An adjacency list is shuffled once to
each cell that holds any of its nodes, rather than once per node, which limits the cost of dense
subgraphs.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from synweave.operators.edges import link_degrees
from synweave.operators.in_cell import find_triangles_in_cell
from synweave.operators.joins import hub_join
from synweave.operators.voting import MIN_PARTITION_EDGES
from synweave.scratch import materialize

# Nodes up to this degree have a short adjacency list under any node ordering.
HIGH_DEGREE_THRESHOLD = 48

# Words up to this degree may be ordered by hash instead of by degree.
MAX_HASHED_DEGREE = 256

# Approximate limits per cell: edges in its own adjacency lists, and incoming lists for any one node.
CELL_EDGES = 500_000
VISITORS_PER_LANE = 4096

# A word id stores the log of the word's degree above this bit. These bits are zero in a hashed id.
_DEGREE_SHIFT = _HASH_BITS = 56
FIRST_LOOKUP_ID = 1 << _DEGREE_SHIFT

_ROLE_COLUMNS = ["ego", "member", "target"]
_SIDE_COLUMNS = ["to_member", "to_target", "inner_edge"]


def with_word_ids(pairs: DataFrame) -> DataFrame:
    """Encode ``src`` and ``dst`` as integer ids, keeping the words in ``src_word`` and ``dst_word``.

    The result is materialized. Adjacency lists are shuffled, so they should hold integers rather
    than words. Ids increase with degree, to within a factor of two, so each link can be assigned to
    the endpoint with the smaller id.
    """
    degrees = link_degrees(pairs.selectExpr("src AS a", "dst AS b"))
    word_id_sql = f"shiftleft(ceil(log2(degree)), {_DEGREE_SHIFT}) + monotonically_increasing_id()"
    ids = materialize(degrees.selectExpr("node", f"{word_id_sql} AS id"))
    for endpoint in ("src", "dst"):
        word_col = f"{endpoint}_word"
        pairs = hub_join(
            pairs.withColumnRenamed(endpoint, word_col),
            ids.toDF(word_col, endpoint),
            [word_col],
        )
    return materialize(pairs)


def with_hashed_ids(pairs: DataFrame) -> DataFrame:
    """Encode words as ids like ``with_word_ids``, without materializing another copy of the pairs.

    Intended for materialized pairs that are routed to cells next. Most words use their hash as
    their id. Only high-degree words and hash collisions need a lookup, and they are few enough to
    avoid two shuffles on most graphs.
    """

    def hash_sql(word_col: str) -> str:
        return f"shiftrightunsigned(xxhash64({word_col}), {64 - _HASH_BITS})"

    degrees = link_degrees(pairs.selectExpr("src AS a", "dst AS b"))
    words_per_hash = F.count("*").over(Window.partitionBy(F.expr(hash_sql("node"))))
    lookup_words = degrees.withColumn("n", words_per_hash).filter(
        f"n > 1 OR degree > {MAX_HASHED_DEGREE}"
    )
    word_id_sql = f"shiftleft(ceil(log2(degree + 1)), {_DEGREE_SHIFT}) + monotonically_increasing_id()"
    ids = materialize(lookup_words.selectExpr("node", f"{word_id_sql} AS id"))
    for endpoint in ("src", "dst"):
        word_col = f"{endpoint}_word"
        pairs = hub_join(
            pairs.withColumnRenamed(endpoint, word_col),
            ids.toDF(word_col, endpoint),
            [word_col],
            "left",
        )
        pairs = pairs.withColumn(
            endpoint, F.coalesce(endpoint, F.expr(hash_sql(word_col)))
        )
    return pairs


def is_hashed(word_id: str) -> str:
    """Return a SQL predicate for whether an id is a hash, implying degree <= ``MAX_HASHED_DEGREE``."""
    return f"{word_id} < {FIRST_LOOKUP_ID}L"


def triangles(links: DataFrame) -> DataFrame:
    """Return one ``(a, b, c)`` row per triangle in materialized, distinct links without self-loops."""
    adjacency = materialize(
        _group_by_lower_degree_endpoint(links).agg(
            F.collect_list("high").alias("above")
        )
    )
    links = adjacency.selectExpr("low AS a", "above AS above_a", "explode(above) AS b")
    joined = hub_join(links, adjacency.toDF("b", "above_b"), ["b"])
    return joined.select(
        "a", "b", F.explode(F.array_intersect("above_a", "above_b")).alias("c")
    )


def explode_corners(triangles_df: DataFrame) -> DataFrame:
    """Explode each triangle into three ``(ego, a, b)`` rows: each vertex with its opposite link."""
    corner_structs = (
        F.struct(F.col(ego).alias("ego"), F.col(a).alias("a"), F.col(b).alias("b"))
        for ego, a, b in ("abc", "bac", "cab")
    )
    return triangles_df.select(F.inline(F.array(*corner_structs)))


def find_ego_edges(
    pairs: DataFrame, payload_cols: Sequence[str], detailed: bool = False
) -> DataFrame:
    """Find each edge ``member -> target`` whose endpoints are both targets of the same ``ego``.

    ``pairs`` has word ids or hashed ids, and may contain self-loops. The ``payload_cols`` of the
    three edges involved are returned in the structs ``to_member``, ``to_target`` and
    ``inner_edge``. Duplicate pairs count once, using the values of an arbitrary row.

    With ``detailed``, each of the three is instead an array with one struct per row of the pair,
    and the vertices' words are added as ``ego_word``, ``member_word`` and ``target_word``.
    """
    suffixes = ["", "_word"] if detailed else [""]
    assignments_sql = ", ".join(
        _role_assignment_sql(*roles, suffixes) for roles in permutations("abc")
    )
    columns = [
        role + suffix for suffix in suffixes for role in _ROLE_COLUMNS
    ] + _SIDE_COLUMNS
    return (
        _triangles_with_sides(pairs, payload_cols, detailed)
        .selectExpr(f"stack(6, {assignments_sql}) AS (is_new, {', '.join(columns)})")
        .filter("is_new")
        .dropna(subset=_SIDE_COLUMNS)
        .drop("is_new")
    )


def _triangles_with_sides(
    pairs: DataFrame, payload_cols: Sequence[str], detailed: bool
) -> DataFrame:
    """Return each triangle's vertices ``a, b, c`` and edges ``ab, ba, ac, ca, bc, cb``.

    Missing edges are null. A self-loop counts as a side, so two or all three vertices may be the
    same node.
    """
    routed_lists = route_adjacency_lists_to_cells(pairs, payload_cols, detailed)
    edge_type = (
        routed_lists.schema["links"]
        .dataType.elementType["edge"]
        .dataType.simpleString()
    )
    fields_ddl = ", ".join(f"{x}{y} {edge_type}" for x, y in permutations("abc", 2))
    if detailed:
        word_type = routed_lists.schema["word"].dataType.simpleString()
        fields_ddl += f", a_word {word_type}, b_word {word_type}, c_word {word_type}"

    def find_triangles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return find_triangles_in_cell(batches)

    return routed_lists.mapInArrow(
        find_triangles, f"a BIGINT, b BIGINT, c BIGINT, {fields_ddl}"
    )


def route_adjacency_lists_to_cells(
    pairs: DataFrame, payload_cols: Sequence[str], detailed: bool = False
) -> DataFrame:
    """Replicate each adjacency list to its node's home cells and to its neighbours' cells.

    Returns ``(cell, is_visit, low, links)``, where ``is_visit`` marks a copy sent to a neighbour's
    cell. ``links`` has ``(high, host, is_up, edge)`` for each edge to or from a higher node, with
    ``host`` being the cell that receives the copy for that node. A node that receives very many
    lists is salted across several home cells (*lanes*) to spread the load. Within each cell, home
    lists sort first.

    With ``detailed``, ``edge`` is an array of all of a pair's rows, and each list has its node's
    ``word``. Only home lists also have the ``words`` of their higher nodes, which is enough to
    decode a triangle.
    """
    max_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_edges = pairs.count()
    num_partitions = min(max_partitions, 1 + num_edges // MIN_PARTITION_EDGES)
    num_cells = max(num_partitions, math.ceil(num_edges / CELL_EDGES))

    def lane_count_sql(node_col: str) -> str:
        degree_sql = f"shiftleft(1L, int({node_col} >> {_DEGREE_SHIFT}))"
        return f"least({num_cells}, 1 + {degree_sql} DIV {VISITORS_PER_LANE})"

    def cell_id_sql(node_col: str, salt: str) -> str:
        return f"int(pmod(hash({node_col}) + {salt}, {num_cells}))"

    host_sql = cell_id_sql("high", f"pmod(xxhash64(low), {lane_count_sql('high')})")
    links_agg = F.expr(
        f"collect_list((high, {host_sql} AS host, is_up, edge)) AS links"
    )
    endpoint_exprs = [
        "least(src, dst) AS low",
        "greatest(src, dst) AS high",
        "src <= dst AS is_up",
    ]
    edge_sql = f"struct({', '.join(payload_cols)}) AS edge"
    output_word_exprs = []
    if detailed:
        word_exprs = (
            "IF(is_up, src_word, dst_word) AS word",
            "IF(is_up, dst_word, src_word) AS other",
        )
        oriented = pairs.selectExpr(*endpoint_exprs, *word_exprs, edge_sql).repartition(
            "low"
        )
        oriented = oriented.groupBy(*oriented.drop("edge").columns).agg(
            F.collect_list("edge").alias("edge")
        )
        adjacency = oriented.groupBy("low", "word").agg(
            links_agg, F.collect_list("other").alias("words")
        )
        output_word_exprs = ["word", "IF(n < 0, words, NULL) AS words"]
    else:
        adjacency = (
            pairs.selectExpr(*endpoint_exprs, edge_sql)
            .repartition("low")
            .groupBy("low")
            .agg(links_agg)
        )
    # Home cell ids are bitwise-inverted to distinguish them from neighbours' cell ids.
    home_cells_sql = f"transform(sequence(0L, {lane_count_sql('low')} - 1), lane -> ~{cell_id_sql('low', 'lane')})"
    replicated = adjacency.selectExpr(
        "*", f"explode(concat({home_cells_sql}, array_distinct(links.host))) AS n"
    )
    routed_lists = replicated.selectExpr(
        "greatest(n, ~n) AS cell",
        "n >= 0 AS is_visit",
        "low",
        "links",
        *output_word_exprs,
    )
    return routed_lists.repartitionById(num_partitions, "cell").sortWithinPartitions(
        "cell", "is_visit"
    )


def _role_assignment_sql(
    ego: str, member: str, target: str, suffixes: Sequence[str]
) -> str:
    """Build the SQL for ``is_new``, ``_ROLE_COLUMNS`` and ``_SIDE_COLUMNS`` for one role assignment.

    If two vertices are the same node, ``is_new`` is true for only one of their two assignments.
    """
    roles = ego + member + target
    distinct_conditions = [
        f"{x} != {y}" for x, y in ("ab", "bc") if roles.index(x) > roles.index(y)
    ]
    is_new_sql = " AND ".join(distinct_conditions) or "TRUE"
    vertex_cols = [vertex + suffix for suffix in suffixes for vertex in roles]
    return ", ".join(
        [is_new_sql, *vertex_cols, ego + member, ego + target, member + target]
    )


def _group_by_lower_degree_endpoint(links: DataFrame) -> GroupedData:
    """Order the endpoints of each link ``(a, b)`` as ``low`` and ``high``, and group by ``low``.

    Only high-degree nodes need a degree lookup, and they are few enough to avoid two shuffles on
    most graphs. All other nodes rank below them, ordered by value.
    """
    high_degree_nodes = materialize(
        link_degrees(links).filter(F.col("degree") > HIGH_DEGREE_THRESHOLD)
    )
    for endpoint in "ab":
        links = hub_join(
            links,
            high_degree_nodes.toDF(endpoint, f"{endpoint}_degree"),
            [endpoint],
            "left",
        )
    a_is_lower = "(coalesce(a_degree, 0), a) <= (coalesce(b_degree, 0), b)"
    oriented = links.selectExpr(
        "*", f"IF({a_is_lower}, a, b) AS low", f"IF({a_is_lower}, b, a) AS high"
    )
    # Group sizes are bounded, so partial aggregation before the shuffle would gain nothing.
    return oriented.repartition("low").groupBy("low")
