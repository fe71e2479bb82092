"""Triangle enumeration within the cells of ``triangles.route_adjacency_lists_to_cells``.

A task indexes only the adjacency lists local to its current cell (the build side). The lists
flagged ``is_visit`` (the probe side) are streamed against that index. Ego edges are emitted as
*messages*: rows with one array per ego edge column.
"""

import sys
from collections.abc import Iterator
from itertools import groupby, permutations
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Number of wedges (pairs of links) looked up per batch. A batch can exceed this by at most the
# length of one adjacency list.
WEDGE_BATCH_SIZE = 1_000_000

# Buffered ego edges are sorted and flushed as messages once they reach EDGE_BATCH_SIZE. The other
# two limits cap the edges in a message and in a stored row of a hub word.
EDGE_BATCH_SIZE = 1_000_000
EDGES_PER_MESSAGE = 50_000
EDGES_PER_CHUNK = 256

_EGO_EDGE_COLUMNS = ["graph", "u", "v", "via", "weight", "copies"]
_ENDPOINT_SORT_KEYS = [("u", "ascending"), ("v", "ascending")]

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_triangles_in_cell(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the vertices ``a <= b <= c`` and six edges of each triangle whose ``b`` is probed here."""
    indexed_cell = local_index = None
    for (cell, is_probe), runs in groupby(_iter_cell_runs(batches), itemgetter(0)):
        if not is_probe:
            (adjacency,) = (
                pa.Table.from_batches(batch for _, batch in runs)
                .combine_chunks()
                .to_batches()
            )
            indexed_cell = cell
            local_index = _LocalAdjacencyIndex(adjacency)
        elif cell == indexed_cell:
            for _, probe_batch in runs:
                yield from local_index.triangles(probe_batch)


def build_ego_edge_messages(
    batches: Iterator[pa.RecordBatch], num_partitions: int, first_hub_id: int
) -> Iterator[pa.RecordBatch]:
    """Yield ego edge messages for the triangles found here, given links with ``(node, vote, copies)``.

    A non-hub word's ``part`` is its id modulo ``num_partitions``. Messages for hub words are
    hashed to ``part`` values of ``num_partitions`` and above.
    """
    buffer = []
    for triangles in find_triangles_in_cell(batches):
        for roles in permutations("abc"):
            if len(edges := _extract_ego_edges(triangles, *roles)):
                buffer.append(edges)
            if sum(map(len, buffer)) >= EDGE_BATCH_SIZE:
                yield _build_messages(buffer, num_partitions, first_hub_id)
                buffer = []
    if buffer:
        yield _build_messages(buffer, num_partitions, first_hub_id)


def build_partition_bundles(pairs: pa.Table, parcels: pa.Table) -> pa.Table:
    """Build the output of ``bundles.bundle_ego_graphs`` for one partition.

    ``parcels`` holds the ego edge messages. A pair with a null ``word`` is a reverse entry.
    """
    edges = pa.table(
        {name: pc.list_flatten(parcels[name]) for name in _EGO_EDGE_COLUMNS}
    )
    edges = edges.set_column(2, "v", pc.add(edges["u"], edges["v"])).sort_by(
        _ENDPOINT_SORT_KEYS
    )
    entries, join_keys = pairs.filter(pairs["word"].is_valid()), ["graph", "member"]
    reverse_entries = pairs.filter(pairs["word"].is_null()).select([*join_keys, "node"])
    entries = entries.join(
        reverse_entries.rename_columns([*join_keys, "back"]),
        join_keys,
        use_threads=False,
    )
    entries = entries.sort_by("node")
    if len(entries):
        entry_starts = _run_starts(entries["graph"].to_numpy())
        edge_starts = np.searchsorted(
            edges["u"].to_numpy(), entries["node"].to_numpy()[entry_starts]
        )
        key_columns = entries.select(["graph", "word"]).take(entry_starts).columns
    else:
        edge_starts = _run_starts(edges["graph"].to_numpy(), EDGES_PER_CHUNK)
        entry_starts = np.zeros_like(edge_starts)
        key_columns = [
            edges["graph"].take(edge_starts),
            pa.nulls(len(entry_starts), pairs["word"].type),
        ]
    entries = entries.select(["node", "neighbour", "weight", "member", "back"])
    list_columns = [
        _to_list_array(
            pa.StructArray.from_arrays(_to_column_arrays(table), table.column_names),
            starts,
        )
        for table, starts in (
            (entries, entry_starts),
            (edges.drop_columns("graph"), edge_starts),
        )
    ]
    return pa.table(
        [*key_columns, *list_columns], ["graph", "word", "entries", "edges"]
    )


def _extract_ego_edges(
    triangles: pa.RecordBatch, ego: str, member: str, target: str
) -> pa.RecordBatch:
    """Extract ego edges as in ``triangles.find_ego_edges``, for one assignment of vertex roles."""
    sides = [triangles[side] for side in (ego + member, ego + target, member + target)]
    roles = ego + member + target
    conditions = [side.is_valid() for side in sides]
    for x, y in ("ab", "bc"):
        if roles.index(x) > roles.index(y):
            conditions.append(pc.not_equal(triangles[x], triangles[y]))
    mask = np.logical_and.reduce(
        [condition.to_numpy(zero_copy_only=False) for condition in conditions]
    )
    columns = [
        triangles[ego],
        sides[0].field("node"),
        sides[1].field("node"),
        *sides[2].flatten(),
    ]
    return pa.record_batch(columns, _EGO_EDGE_COLUMNS).filter(pa.array(mask))


def _build_messages(
    batches: list[pa.RecordBatch], num_partitions: int, first_hub_id: int
) -> pa.RecordBatch:
    """Pack ego edges into messages, delta-encoding ``v`` against ``u`` for better compression."""
    edges = pa.Table.from_batches(batches)
    graph_ids, u, v = (edges[name].to_numpy() for name in ("graph", "u", "v"))
    partition_ids = np.where(
        graph_ids < first_hub_id, graph_ids % num_partitions, num_partitions
    )
    order = np.lexsort((v, u, partition_ids))
    starts = _run_starts(partition_ids[order], EDGES_PER_MESSAGE)
    first_rows = order[starts]
    salt = np.where(
        partition_ids[first_rows] < num_partitions,
        0,
        (u[first_rows] * 1_000_003 + v[first_rows]) % (1 << 30),
    )
    edges = edges.set_column(2, "v", pa.array(v - u)).take(order)
    list_columns = {
        name: _to_list_array(values, starts)
        for name, values in zip(_EGO_EDGE_COLUMNS, _to_column_arrays(edges))
    }
    return pa.record_batch(
        {"part": pa.array(partition_ids[first_rows] + salt, pa.int32())} | list_columns
    )


def _run_starts(ids: np.ndarray, max_run_length: int | None = None) -> np.ndarray:
    is_start = np.diff(ids, prepend=-1) != 0
    if max_run_length:
        is_start[::max_run_length] = True
    return np.flatnonzero(is_start)


def _to_column_arrays(table: pa.Table) -> list[pa.Array]:
    return [column.combine_chunks() for column in table.columns]


def _to_list_array(values: pa.Array, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(starts, len(values)), values)


def _iter_cell_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        cells, is_probe = (batch[name].to_numpy(False) for name in ("cell", "is_visit"))
        starts = np.flatnonzero(np.diff(2 * cells + is_probe, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield (cells[start], is_probe[start]), batch[start:end]


class _AdjacencyLists:
    """Flattened adjacency lists, each with one link per higher node, in ascending order.

    For each link, ``up`` and ``down`` are its two directed edges, and ``rest`` is the number of
    links remaining in its list, including itself. ``owner`` is the index of its list, and
    ``first`` is the index of one of its rows in the flattened input.
    """

    def __init__(self, adjacency: pa.RecordBatch):
        *fields, edges = adjacency["links"].flatten().flatten()
        high, host, is_up = (field.to_numpy(zero_copy_only=False) for field in fields)
        list_ids = np.repeat(
            np.arange(len(adjacency)), adjacency["links"].value_lengths().to_numpy()
        )
        keys = list_ids << 32 | np.unique(high, return_inverse=True)[1]
        order = np.argsort(keys << 1 | is_up)
        starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        first_rows = order[starts]
        last_rows = order[np.append(starts[1:], len(order)) - 1]

        list_ids = list_ids[first_rows]
        self.high = high[first_rows]
        self.host = host[first_rows]
        self.lists = adjacency
        self.owner = list_ids
        self.first = first_rows
        self.low = adjacency["low"].to_numpy()[list_ids]
        self.up = edges.take(pa.array(last_rows, mask=~is_up[last_rows]))
        self.down = edges.take(
            pa.array(first_rows, mask=is_up[first_rows] & (self.low != self.high))
        )
        self.rest = np.cumsum(np.bincount(list_ids))[list_ids] - np.arange(
            len(list_ids)
        )


class _LocalAdjacencyIndex:
    def __init__(self, adjacency: pa.RecordBatch):
        self._cell = adjacency["cell"][0].as_py()
        self._links = _AdjacencyLists(adjacency.sort_by("low"))
        self._nodes = np.union1d(self._links.low, self._links.high)
        self._keys = self._places(self._links.low) << 32 | self._places(
            self._links.high
        )

    def triangles(self, probe_batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        probe_links = _AdjacencyLists(probe_batch)
        node_indices = self._places(probe_links.high)
        candidates = np.flatnonzero(
            (probe_links.host == self._cell) & (node_indices >= 0)
        )
        batch_ids = np.cumsum(probe_links.rest[candidates]) // WEDGE_BATCH_SIZE
        for link_indices in np.split(
            candidates, np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            counts = probe_links.rest[link_indices]
            ab = np.repeat(link_indices, counts)
            ac = ab + np.arange(len(ab)) - np.repeat(np.cumsum(counts) - counts, counts)
            bc = _find_sorted_indices(
                node_indices[ab] << 32 | node_indices[ac], self._keys
            )
            ab, ac, bc = (side[bc >= 0] for side in (ab, ac, bc))
            yield pa.record_batch(
                {
                    "a": probe_links.low[ab],
                    "b": probe_links.high[ab],
                    "c": probe_links.high[ac],
                    "ab": probe_links.up.take(ab),
                    "ac": probe_links.up.take(ac),
                    "ba": probe_links.down.take(ab),
                    "bc": self._links.up.take(bc),
                    "ca": probe_links.down.take(ac),
                    "cb": self._links.down.take(bc),
                }
                | self._words(probe_links, ab, bc)
            )

    def _words(
        self, probe_links: _AdjacencyLists, ab: np.ndarray, bc: np.ndarray
    ) -> dict[str, pa.Array]:
        local_links = self._links
        if "word" not in local_links.lists.schema.names:
            return {}
        return {
            "a_word": probe_links.lists["word"].take(probe_links.owner[ab]),
            "b_word": local_links.lists["word"].take(local_links.owner[bc]),
            "c_word": local_links.lists["words"].flatten().take(local_links.first[bc]),
        }

    def _places(self, nodes: np.ndarray) -> np.ndarray:
        return _find_sorted_indices(nodes, self._nodes)


def _find_sorted_indices(values: np.ndarray, sorted_array: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_array``, or -1 if it is not found."""
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)
