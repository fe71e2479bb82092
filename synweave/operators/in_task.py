"""The sequential parts of the graph algorithms, for the edges that one task holds.

Each takes and returns Arrow data. In between, nodes and classes are positions in the pack's
sorted ids, so a smaller position is a smaller id.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from synweave.functions.scores import SCORE_SCALE, WINNING_TOTAL

_NULL_CLASS = -1

# Depths with few edges vote together up to this many, so that a chain costs no step per node.
_EDGES_PER_WAVE = 1024

# Bundles vote together up to this many edges, plus at most those of one bundle.
_BUNDLE_BATCH_EDGES = 100_000

# A node with more links tells its neighbours nothing, or it would draw all their groups together.
_HIGH_DEGREE_THRESHOLD = 256

_EDGE_COLUMNS = ["u", "v", "weight", "copies"]
_LABELS_SCHEMA = pa.schema(
    {"node": pa.int64(), "cls": pa.int64(), "last_change": pa.int32()}
)

# Shipping the code of these functions spares users from installing this package on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def vote_sequentially_in_partition(
    edges: pa.Table, passes: int, weighting: str
) -> pa.Table:
    """``turn_voting.vote_in_turn`` for edges ``(u, v, weight, copies, u_turn, v_turn)``."""
    nodes, rows, ends = np.unique(
        _concat_columns(edges, "u", "v"), return_index=True, return_inverse=True
    )
    place = np.argsort(
        np.argsort(_concat_columns(edges, "u_turn", "v_turn")[rows], kind="stable")
    )
    history = _vote_from_singleton_labels(
        *np.split(ends, 2), edges, place, passes, weighting
    )
    labels = pa.array(nodes[history[-1]], mask=history[-1] == _NULL_CLASS)
    return pa.table(
        {"node": nodes, "cls": labels, "last_change": _find_last_change_passes(history)}
    )


def induce_bundle_senses(
    bundles: pa.RecordBatch, passes: int, weighting: str, split_unattached: bool
) -> Iterator[pa.RecordBatch]:
    """``bundles.cluster_bundles`` for bundles that have the ``turns`` of their entries."""
    portions = (
        np.cumsum(bundles["edges"].value_lengths().to_numpy()) // _BUNDLE_BATCH_EDGES
    )
    starts = np.flatnonzero(np.diff(portions, prepend=-1))
    for start, end in pairwise([*starts, len(bundles)]):
        yield _BundleBatch(bundles[start:end]).senses(
            passes, weighting, split_unattached
        )


def link_senses_in_partition(asking: pa.Table, contexts: pa.Table) -> pa.Table:
    """``bundles.link_quiet_words`` for entries and all ``(node, sense, term)`` that they name."""
    contexts = contexts.sort_by("node")
    nodes, senses, terms = (
        contexts[name].to_numpy() for name in ("node", "sense", "term")
    )
    rows = best = np.zeros(0, np.int64)
    if len(asking):
        askers = np.repeat(
            np.arange(len(asking)), pc.list_value_length(asking["vias"]).to_numpy()
        )
        vias = np.searchsorted(nodes, pc.list_flatten(asking["vias"]).to_numpy())
        weights = pc.list_flatten(asking["probe_weights"]).to_numpy()
        parts = terms[vias] * (weights / asking["probe_length"].to_numpy()[askers])
        rows, best = _elect_classes(
            askers, np.searchsorted(nodes, senses)[vias], parts, above=0
        )
    linked = asking.take(rows[best != _NULL_CLASS])
    chosen = nodes[best[best != _NULL_CLASS]]
    columns = linked["sense"], pa.array(chosen), linked["weight"], linked["node"]
    return pa.table(columns, ["u", "v", "weight", "entry"])


def build_partition_layout(edges: pa.Table) -> pa.Table:
    """A pack's edges as one row, and for each pack that is ``home`` to some targets a row of those.

    The second kind of row goes to that home, and names this pack as its ``reader``.
    """
    edges = edges.sort_by("u")
    own = {name: _to_list_array(edges[name], [0]) for name in ("u", "v", "weight")}
    targets = edges.group_by(["home", "v"], use_threads=False).aggregate([])
    targets = targets.sort_by([("home", "ascending"), ("v", "ascending")])
    starts = np.flatnonzero(np.diff(targets["home"].to_numpy(), prepend=-1))
    read = {
        "pack": targets["home"].take(starts),
        "reader": edges["pack"][: len(starts)],
        "v": _to_list_array(targets["v"], starts),
    }
    rows = [pa.table({"pack": edges["pack"][:1]} | own), pa.table(read)]
    return pa.concat_tables(rows, promote_options="default")


def run_partition_superstep(
    layout: pa.Table, parcels: pa.Table, votes: bool, tells: bool
) -> pa.Table:
    """The parcels that a pack ``tells`` its readers, or else one with the labels of all its nodes.

    If it ``votes``, the given parcels label its targets. Otherwise they label its own nodes.
    """
    nodes, classes = (pc.list_flatten(parcels[name]) for name in ("node", "cls"))
    if votes:
        own = layout.filter(layout["reader"].is_null())
        u, v, weights = (pc.list_flatten(own[name]) for name in ("u", "v", "weight"))
        nodes, classes = _elect_from_neighbour_labels(
            u.to_numpy(), v, weights.to_numpy(), nodes, classes
        )
    packs, starts = layout["pack"][:1], [0] if len(layout) else []
    if tells:
        read = layout.filter(layout["reader"].is_valid())
        places = _find_indices(pc.list_flatten(read["v"]), nodes.to_numpy())
        known = np.flatnonzero(places >= 0)
        sizes = pc.list_value_length(read["v"]).to_numpy()
        packs, starts = read["reader"], np.searchsorted(known, np.cumsum(sizes) - sizes)
        nodes, classes = nodes.take(places[known]), classes.take(places[known])
    lists = [_to_list_array(values, starts) for values in (nodes, classes)]
    return pa.table([packs, *lists], ["pack", "node", "cls"])


def route_edges_by_source(
    edges: pa.RecordBatch, hubs: list[int], packs: int
) -> pa.Table:
    """Parcels that bring the edges and their stubs to the packs of their sources, except hubs."""
    none = np.zeros(len(edges), np.int64)
    stubs = edges["v"], edges["u"], pa.array(none.astype(float)), pa.array(none)
    rows = pa.table(
        [pa.concat_arrays(both) for both in zip(edges.columns, stubs)], _EDGE_COLUMNS
    )
    rows = rows.filter(~np.isin(rows["u"].to_numpy(), hubs))
    return _rows_to_messages(rows, _hash_to_partition(rows["u"].to_numpy(), packs))


def build_link_layout(parcels: pa.Table, hubs: list[int], packs: int) -> pa.Table:
    """One row with a pack's edges, the stubs that repeat none of them, and their source ``nodes``.

    ``tells`` and ``hears`` give the pack's own end of each link, as a place among the nodes. Both
    are sorted by the other end's pack, then by the end that tells, then by the end that hears. So
    what one pack tells another needs no addresses. Its ``readers`` have their ``starts`` in both.
    """
    edges = _messages_to_rows(parcels)
    edges = edges.take(np.argsort(edges["copies"].to_numpy() == 0, kind="stable"))
    ids, ends = np.unique(_concat_columns(edges, "u", "v"), return_inverse=True)
    u, v = np.split(ends, 2)
    _, links = np.unique(u << 32 | v, return_index=True)
    kept = edges["copies"].to_numpy() > 0
    kept[links] = True

    is_own = np.bincount(u, minlength=len(ids)) > 0
    is_hub = np.isin(ids, hubs)
    links = links[~is_hub[v[links]]]
    places = (np.cumsum(is_own) - 1)[u[links]]
    homes = _hash_to_partition(ids, packs)[v[links]]
    by_home = np.argsort(homes, kind="stable")
    starts = np.flatnonzero(np.diff(homes[by_home], prepend=-1))
    routes = {
        "hears": places[np.argsort(homes << 32 | v[links], kind="stable")],
        "tells": places[by_home],
        "readers": homes[by_home[starts]],
        "starts": starts,
    }
    lists = dict(
        zip(_EDGE_COLUMNS, edges.filter(kept).columns),
        nodes=pa.chunked_array([ids[is_own]]),
    )
    lists |= {
        name: pa.chunked_array([routes[name].astype(np.int32)]) for name in routes
    }
    row = {name: _to_list_array(values, [0]) for name, values in lists.items()}
    return pa.table({"pack": parcels["pack"][:1]} | row)


def send_min_node_ids(layout: pa.Table, heard: pa.Table | None) -> pa.Table:
    """For each reader of a pack, the ``lowest`` node known at this end of each of their links."""
    tells, readers, starts = (
        pc.list_flatten(layout[name]).to_numpy()
        for name in ("tells", "readers", "starts")
    )
    known = np.where(
        _is_high_degree(layout),
        np.iinfo(np.int64).max,
        _compute_min_node_ids(layout, heard),
    )
    lowest = _to_list_array(pa.chunked_array([known[tells]]), starts)
    sender = pa.repeat(layout["pack"][0], len(readers))
    return pa.table({"pack": readers, "sender": sender, "lowest": lowest})


def route_edges_by_centre(
    layout: pa.Table, heard: pa.Table, packs: int, most: int
) -> pa.Table:
    """Parcels that bring each node's edges and stubs to its ``centre``: the lowest node it knows.

    Where more than ``most`` of them would go to one centre, they stay in their pack and have none.
    So do those of a busy node.
    """
    edges = _messages_to_rows(layout.select(["pack", *_EDGE_COLUMNS]))
    sources = _find_indices(edges["u"], pc.list_flatten(layout["nodes"]).to_numpy())
    lowest, groups = np.unique(
        _compute_min_node_ids(layout, heard), return_inverse=True
    )
    groups = groups[sources]
    stays = (np.bincount(groups) > most)[groups] | _is_high_degree(layout)[sources]
    homes = np.where(
        stays, layout["pack"][0].as_py(), _hash_to_partition(lowest, packs)[groups]
    )
    return _rows_to_messages(
        edges.append_column("centre", pa.array(lowest[groups], mask=stays)), homes
    )


def vote_on_complete_components(
    parcels: pa.Table, passes: int, weighting: str
) -> pa.Table:
    """``vote_on_pack`` for the connected pieces that are whole here, and the edges of the others.

    A source has all its edges and stubs here, so a piece is whole if all its nodes are sources.
    """
    edges = _messages_to_rows(parcels)
    ids, ends = np.unique(_concat_columns(edges, "u", "v"), return_inverse=True)
    u, v = np.split(ends, 2)
    piece = _find_connected_components(u, v, len(ids))
    is_whole = ~np.isin(piece, piece[np.bincount(u, minlength=len(ids)) == 0])[u]
    is_edge = edges["copies"].to_numpy() > 0
    whole = edges.filter(is_edge & is_whole)
    others = edges.filter(is_edge & ~is_whole)
    labels = (
        vote_sequentially_in_partition(whole, passes, weighting)
        if len(whole)
        else _LABELS_SCHEMA.empty_table()
    )
    return pa.concat_tables(
        [labels, others.select([*_EDGE_COLUMNS, "centre"])], promote_options="default"
    )


def vote_in_block(members: pa.Table, heard: pa.Table, passes: int) -> pa.Table:
    """The new ``history`` of a block's own nodes, and the pass ``dirty_from`` which it differs.

    ``members`` is one block of ``blocks.Blocks``. ``heard`` has the latest ``history`` and
    ``dirty_from`` of the nodes on its rim, and of its own nodes, which alone have ``readers``. Both
    have the nodes' ``turn``. Connected pieces of the block that hear no news keep their histories.
    """
    run = _BlockRun(members, heard, passes, news_only=True)
    own = heard.filter(heard["readers"].is_valid())
    columns = np.searchsorted(run.nodes, own["node"].to_numpy())
    history = run.history[:, columns]
    differs = history != _pad_history(run.given[:, columns], len(history))

    kept = _find_last_change_passes(history) + 1
    classes = run.labels(history.T[np.arange(len(history)) < kept[:, None]])
    return pa.table(
        {
            "node": own["node"],
            "home": own["block"],
            "readers": own["readers"].cast(pa.list_(pa.int32())),
            "history": pa.ListArray.from_arrays(np.append(0, np.cumsum(kept)), classes),
            "dirty_from": pa.array(
                differs.argmax(axis=0), pa.int32(), mask=~differs.any(axis=0)
            ),
        }
    )


def find_block_components(members: pa.Table) -> pa.Table:
    """``(block, node, home, piece)``: the connected pieces of a block, which can vote apart.

    A node on the rim joins no pieces. It has a row without a ``home`` for each piece that reads it.
    """
    targets = pc.list_flatten(members["targets"])
    degrees = pc.list_value_length(members["targets"]).to_numpy()
    sources = np.repeat(np.arange(len(members)), degrees)
    places = _find_indices(targets, members["node"].to_numpy())
    inner = places >= 0
    piece = _find_connected_components(sources[inner], places[inner], len(members))
    listed = members.select(["block", "node", "home"]).append_column(
        "piece", pa.array(piece)
    )
    readers = listed.select(["block", "piece"]).take(sources[~inner])
    rim = readers.append_column("node", targets.filter(pa.array(~inner)))
    rim = rim.group_by(rim.column_names, use_threads=False).aggregate([])
    return pa.concat_tables([listed, rim], promote_options="default")


def trace_block_votes(members: pa.Table, heard: pa.Table, passes: int) -> pa.Table:
    """Each vote that other blocks read, and the vote on the rim that its class came from, if any.

    A vote is taken to copy the heaviest of the targets that back its class.
    """
    run = _BlockRun(members, heard, passes)
    size = len(run.nodes)
    classes = _pad_history(run.history, passes + 1).ravel()
    by_weight = np.argsort(run.weights, kind="stable")
    sources = run.sources[by_weight]
    targets = run.targets[by_weight]
    seen = targets - size * (run.place[targets] >= run.place[sources])

    origin = np.arange(len(classes))
    for first in range(size, len(classes), size):
        backs = classes[first + seen] == classes[first + sources]
        origin[first + sources[backs]] = first + seen[backs]
    origin = _find_roots(origin)

    read = heard.filter(pc.greater(pc.list_value_length(heard["readers"]), 0))[
        "node"
    ].to_numpy()
    votes = (
        size * np.arange(passes + 1)[:, None] + np.searchsorted(run.nodes, read)
    ).ravel()
    from_pass, from_node = np.divmod(origin[votes], size)
    return pa.table(
        {
            "node": run.nodes[votes % size],
            "pass_no": pa.array(votes // size, pa.int32()),
            "cls": run.labels(classes[votes]),
            "from_node": pa.array(run.nodes[from_node], mask=run.votes_here[from_node]),
            "from_pass": pa.array(from_pass, pa.int32()),
        }
    )


def compute_partition_distances(paths: pa.Table) -> pa.Table:
    """``(node, distance)`` by Dijkstra's search over ``(u, v, length)``; a null ``v`` is a goal."""
    paths_into = defaultdict(list)
    for u, v, length in zip(
        *(paths[name].to_pylist() for name in ("u", "v", "length"))
    ):
        paths_into[v].append((length, u))
    pending, found = sorted(paths_into[None]), {}
    while pending:
        distance, node = heappop(pending)
        if node not in found:
            found[node] = distance
            for length, source in paths_into[node]:
                heappush(pending, (distance + length, source))
    columns = [
        pa.array(values, pa.int64()) for values in (list(found), list(found.values()))
    ]
    return pa.table(columns, ["node", "distance"])


def spread_classes_in_partition(edges: pa.Table, first_wave: int) -> pa.Table:
    """``spreading.spread_classes`` for edges ``(u, v, weight)`` with the ``cls`` of ``v``."""
    nodes, ends = np.unique(_concat_columns(edges, "u", "v"), return_inverse=True)
    sources, targets = np.split(ends, 2)
    weights = edges["weight"].to_numpy()
    edges_into = np.split(
        np.argsort(targets), np.cumsum(np.bincount(targets, None, len(nodes)))
    )

    voting = np.flatnonzero(edges["cls"].is_valid().to_numpy())
    classes = np.full(len(nodes), _NULL_CLASS)
    waves = np.zeros(len(nodes), np.int32)
    ids, given = np.unique(edges["cls"].drop_null().to_numpy(), return_inverse=True)
    classes[targets[voting]], wave = given, first_wave
    while len(voting):
        voters, winners = _elect_classes(
            sources[voting], classes[targets[voting]], weights[voting]
        )
        classes[voters], waves[voters] = winners, wave
        voting = np.concatenate([edges_into[voter] for voter in voters])
        voting = voting[classes[sources[voting]] == _NULL_CLASS]
        wave = wave + 1

    reached = waves > 0
    labels = ids[classes[reached]].astype(np.int64)
    return pa.table({"node": nodes[reached], "cls": labels, "wave": waves[reached]})


def contract_to_stars(links: pa.RecordBatch) -> pa.RecordBatch:
    """Links that connect the same nodes as those given, each node linked to one of lowest rank.

    ``links`` has the ends ``a`` and ``b`` of any type, ``a_rank``, ``b_rank`` and perhaps a
    ``graph``. Each tree is hooked under its lowest neighbouring tree until no link joins two.
    """
    ends = pa.concat_arrays([links["a"], links["b"]])
    keys = ends.dictionary_encode().indices.to_numpy().astype(np.int64)
    if in_graphs := "graph" in links.schema.names:
        graphs = pa.concat_arrays([links["graph"]] * 2)
        keys |= graphs.dictionary_encode().indices.to_numpy().astype(np.int64) << 32
    _, rows, nodes = np.unique(keys, return_index=True, return_inverse=True)
    by_rank = np.argsort(_concat_columns(links, "a_rank", "b_rank")[rows])
    rows, (a, b) = rows[by_rank], np.split(np.argsort(by_rank)[nodes], 2)

    root = _find_connected_components(a, b, len(rows))
    leaves = np.flatnonzero(root != np.arange(len(rows)))
    stars = {"a": ends.take(rows[leaves]), "b": ends.take(rows[root[leaves]])}
    return pa.record_batch(
        {"graph": graphs.take(rows[leaves])} | stars if in_graphs else stars
    )


def label_partition_components(rows: pa.Table) -> pa.Table:
    """``components.label_components`` for rows ``(graph, a, b)``; a null ``b`` lists a node."""
    links = rows.filter(rows["b"].is_valid())
    listed = rows.filter(rows["b"].is_null())
    ends = pa.concat_tables(
        part.select(["graph", end]).rename_columns(["graph", "node"])
        for part, end in ((listed, "a"), (links, "a"), (links, "b"))
    )
    graphs, names = (
        column.combine_chunks().dictionary_encode() for column in ends.columns
    )
    ranks = pc.rank(names.dictionary).take(names.indices).to_numpy().astype(np.int64)
    keys = graphs.indices.to_numpy().astype(np.int64) << 32 | ranks
    _, first_rows, nodes = np.unique(keys, return_index=True, return_inverse=True)
    own, a, b = np.split(nodes, [len(listed), len(listed) + len(links)])
    roots = _find_connected_components(a, b, len(first_rows))[own]
    labelled = ends[: len(listed)].append_column(
        "component", ends["node"].take(first_rows[roots])
    )
    return labelled.append_column("size", pa.array(np.bincount(roots)[roots]))


class _BundleBatch:
    """Bundles laid end to end. A word's entries have consecutive numbers, and so positions."""

    def __init__(self, bundles: pa.RecordBatch):
        self._entries, self._edges = (
            pa.RecordBatch.from_struct_array(bundles[name].flatten())
            for name in ("entries", "edges")
        )
        sizes, counts = (
            bundles[name].value_lengths().to_numpy() for name in ("entries", "edges")
        )
        self._words = bundles.select(["graph", "word"]).take(
            np.arange(len(sizes)).repeat(sizes)
        )
        self._nodes = self._entries["node"].to_numpy()
        self._turns = bundles["turns"].flatten()
        self._is_loop = (
            self._words["graph"].to_numpy() == self._entries["member"].to_numpy()
        )
        firsts = np.cumsum(sizes) - sizes
        shifts = np.repeat(self._nodes[firsts] - firsts, counts)
        self._u, self._v = (self._edges[end].to_numpy() - shifts for end in "uv")

    def senses(
        self, passes: int, weighting: str, split_unattached: bool
    ) -> pa.RecordBatch:
        classes = self._classes(passes, weighting)
        own = np.arange(len(classes))
        unattached = classes == _NULL_CLASS
        leftover = own if split_unattached else self._words["graph"].to_numpy()
        groups = np.where(unattached, ~leftover, classes)
        _, firsts, senses = np.unique(groups, return_index=True, return_inverse=True)

        weights = self._entries["weight"].to_numpy()
        found = {
            "sense": self._nodes[firsts[senses]],
            "first_member": self._entries["neighbour"].take(firsts[senses]),
            "context_length": _compute_group_norms(senses, weights),
            "probe_length": np.hypot(
                _compute_group_norms(senses, np.where(self._is_loop, 0, weights)), 1
            ),
            "unattached": unattached,
        }
        given = {
            n: rows[n]
            for rows in (self._words, self._entries)
            for n in rows.schema.names
        }
        return pa.record_batch(given | found | self._probes(senses, weights))

    def _classes(self, passes: int, weighting: str) -> np.ndarray:
        if not passes:
            return np.arange(len(self._nodes))
        place = np.argsort(np.argsort(self._turns.to_numpy(), kind="stable"))
        return _vote_from_singleton_labels(
            self._u, self._v, self._edges, place, passes, weighting
        )[-1]

    def _probes(self, senses: np.ndarray, weights: np.ndarray) -> dict[str, pa.Array]:
        """A probe holds its own word at 1, which matches the neighbour's edge back to the word."""
        inside = (senses[self._u] == senses[self._v]) & ~self._is_loop[self._v]
        backs = self._entries["back"]
        mutual = np.flatnonzero(backs.is_valid().to_numpy(zero_copy_only=False))
        owners = np.append(self._u[inside], mutual)
        lists = {
            "vias": np.append(
                self._edges["via"].to_numpy()[inside], backs.drop_null().to_numpy()
            ),
            "probe_weights": np.append(weights[self._v[inside]], np.ones(len(mutual))),
        }
        order = np.argsort(owners, kind="stable")
        offsets = np.append(0, np.cumsum(np.bincount(owners, minlength=len(senses))))
        return {
            name: pa.ListArray.from_arrays(offsets, lists[name][order])
            for name in lists
        }


def _compute_group_norms(groups: np.ndarray, components: np.ndarray) -> np.ndarray:
    """``scores.vector_length`` of each component's group."""
    largest = np.zeros(groups.max() + 1)
    np.maximum.at(largest, groups, np.abs(components))
    scales = np.select([largest > 1e140, largest < 1e-140], [1e-200, 1e200], 1.0)
    return (np.sqrt(np.bincount(groups, (components * scales[groups]) ** 2)) / scales)[
        groups
    ]


class _BlockRun:
    """All passes over one block: its edges, the ``given`` histories, and the new ``history``."""

    def __init__(
        self, members: pa.Table, heard: pa.Table, passes: int, news_only: bool = False
    ):
        both = [rows.select(["node", "turn"]) for rows in (members, heard)]
        listed = pa.concat_tables(both, promote_options="default")
        self.nodes, rows, columns = np.unique(
            listed["node"].to_numpy(), return_index=True, return_inverse=True
        )
        self.place = np.argsort(
            np.argsort(listed["turn"].to_numpy()[rows], kind="stable")
        )
        voters, told = np.split(columns, [len(members)])
        self.votes_here = np.bincount(voters, minlength=len(self.nodes)) > 0
        self.sources = np.repeat(
            voters, pc.list_value_length(members["targets"]).to_numpy()
        )
        self.targets = _find_indices(pc.list_flatten(members["targets"]), self.nodes)
        self.weights = pc.list_flatten(members["weights"]).to_numpy()

        labels = pc.list_flatten(heard["history"])
        lengths = pc.list_value_length(heard["history"]).to_numpy()
        self._ids = np.union1d(self.nodes, labels.drop_null().to_numpy())
        within = np.minimum(np.arange(lengths.max())[:, None], lengths - 1)
        self.given = np.tile(np.searchsorted(self._ids, self.nodes), (len(within), 1))
        self.given[:, told] = _find_indices(labels, self._ids)[
            np.cumsum(lengths) - lengths + within
        ]

        voting = (
            self._woken(told, heard["dirty_from"]) if news_only else self.votes_here
        )
        counted = voting[self.sources]
        edges = (
            column[counted] for column in (self.sources, self.targets, self.weights)
        )
        self.history = self.given
        if counted.any():
            self.history = _run_voting_passes(
                *edges, self.place, self.given, voting, passes
            )

    def _woken(self, told: np.ndarray, dirty_from: pa.ChunkedArray) -> np.ndarray:
        """The voters connected to one that has not voted yet, or that has news from the rim."""
        dirty = np.full(len(self.nodes), -1)
        dirty[told] = dirty_from.fill_null(-1).to_numpy()
        inner = self.votes_here[self.targets]
        piece = _find_connected_components(
            self.sources[inner], self.targets[inner], len(self.nodes)
        )
        has_news = np.zeros(len(self.nodes), bool)
        has_news[piece[dirty == 0]] = True
        has_news[piece[self.sources[~inner & (dirty[self.targets] >= 0)]]] = True
        return self.votes_here & has_news[piece]

    def labels(self, classes: np.ndarray) -> pa.Array:
        return pa.array(self._ids[classes], mask=classes == _NULL_CLASS)


def _find_indices(values: pa.ChunkedArray, ids: np.ndarray) -> np.ndarray:
    return (
        pc.index_in(values, pa.array(ids))
        .fill_null(_NULL_CLASS)
        .to_numpy()
        .astype(np.int64)
    )


def _to_list_array(
    values: pa.ChunkedArray, starts: np.ndarray | list[int]
) -> pa.ListArray:
    offsets = np.append(starts, len(values)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values.combine_chunks())


def _hash_to_partition(nodes: np.ndarray, packs: int) -> np.ndarray:
    """Fibonacci hashing, which also spreads ids that rise in even strides."""
    return ((nodes.astype(np.uint64) * 0x9E3779B97F4A7C15 >> 32) % packs).astype(
        np.int64
    )


def _rows_to_messages(rows: pa.Table, packs: np.ndarray) -> pa.Table:
    """One row for each ``pack`` that some of the rows go to, with a list for each column."""
    order = np.argsort(packs, kind="stable")
    starts = np.flatnonzero(np.diff(packs[order], prepend=-1))
    lists = {
        name: _to_list_array(rows[name].take(order), starts)
        for name in rows.column_names
    }
    return pa.table({"pack": packs[order[starts]].astype(np.int32)} | lists)


def _messages_to_rows(parcels: pa.Table) -> pa.Table:
    lists = parcels.drop_columns("pack")
    return pa.table(
        [pc.list_flatten(column) for column in lists.columns], lists.column_names
    )


def _is_high_degree(layout: pa.Table) -> np.ndarray:
    size = len(pc.list_flatten(layout["nodes"]))
    return (
        np.bincount(pc.list_flatten(layout["hears"]).to_numpy(), minlength=size)
        > _HIGH_DEGREE_THRESHOLD
    )


def _compute_min_node_ids(layout: pa.Table, heard: pa.Table | None) -> np.ndarray:
    """For each node of a pack, the lowest among itself and those that its neighbours told it."""
    lowest = pc.list_flatten(layout["nodes"]).to_numpy().copy()
    if heard:
        told = pc.list_flatten(heard.sort_by("sender")["lowest"]).to_numpy()
        np.minimum.at(lowest, pc.list_flatten(layout["hears"]).to_numpy(), told)
    return lowest


def _elect_from_neighbour_labels(
    sources: np.ndarray,
    targets: pa.ChunkedArray,
    weights: np.ndarray,
    nodes: pa.ChunkedArray,
    classes: pa.ChunkedArray,
) -> list[pa.ChunkedArray]:
    """Those of the sorted ``sources`` with a target among the ``nodes``, and their new classes."""
    places = _find_indices(targets, nodes.to_numpy())
    if not (counted := places >= 0).any():
        return [nodes[:0], classes[:0]]
    sources, ids = sources[counted], np.sort(classes.unique().drop_null().to_numpy())
    is_first = np.append(True, sources[1:] != sources[:-1])
    seen = _find_indices(classes, ids)[places[counted]]
    _, winners = _elect_classes(np.cumsum(is_first) - 1, seen, weights[counted])
    elected = pa.array(ids).take(pa.array(winners, mask=winners == _NULL_CLASS))
    return [pa.chunked_array([values]) for values in (sources[is_first], elected)]


def _pad_history(history: np.ndarray, rows: int) -> np.ndarray:
    return history[np.minimum(np.arange(rows), len(history) - 1)]


def _find_roots(parent: np.ndarray) -> np.ndarray:
    while not np.array_equal(above := parent[parent], parent):
        parent = above
    return parent


def _find_connected_components(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` nodes, the lowest node that the links ``(a, b)`` connect it to."""
    root = np.arange(size)
    while (apart := root[a] != root[b]).any():
        a, b = root[a[apart]], root[b[apart]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        root = _find_roots(root)
    return root


def _concat_columns(table: pa.Table, *columns: str) -> np.ndarray:
    return np.concatenate([table[name].to_numpy() for name in columns], dtype=np.int64)


def _vote_from_singleton_labels(
    sources: np.ndarray,
    targets: np.ndarray,
    edges: pa.Table | pa.RecordBatch,
    place: np.ndarray,
    passes: int,
    weighting: str,
) -> np.ndarray:
    """``_vote`` among self-labelled nodes, by the ``weight`` and ``copies`` of the ``edges``."""
    weights = edges["weight"].to_numpy()
    if weighting != "TOP":
        degrees = np.bincount(sources, edges["copies"].to_numpy(), len(place))[targets]
        divisors = np.log(degrees + 1) if weighting == "DIST_LOG" else degrees
        kept = degrees > 0
        sources = sources[kept]
        targets = targets[kept]
        weights = weights[kept] / divisors[kept]

    start = np.arange(len(place))[None]
    return _run_voting_passes(
        sources, targets, weights, place, start, np.ones(len(place), bool), passes
    )


def _run_voting_passes(
    sources: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    place: np.ndarray,
    given: np.ndarray,
    votes_here: np.ndarray,
    passes: int,
) -> np.ndarray:
    """The classes at the start and after each pass, for as long as any of them can change.

    Nodes that don't vote here go through the rows of ``given`` and stay in its last one.
    """
    columns = (sources, targets, weights, place[targets] < place[sources])
    waves = [
        _Wave(*(edges[some] for edges in columns))
        for some in _batch_by_dependency_depth(sources, targets, place)
    ]
    history = [given[0]]
    classes = np.full(len(place), _NULL_CLASS)
    for pass_no in range(1, passes + 1):
        classes = np.where(votes_here, classes, given[min(pass_no, len(given) - 1)])
        for wave in waves:
            wave.vote(classes, history[-1])
        if pass_no >= len(given) and np.array_equal(classes, history[-1]):
            break
        history.append(classes)
    return np.array(history)


class _Wave:
    """Nodes that vote together, again and again if some of them wait for others."""

    def __init__(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
        sees_new: np.ndarray,
    ):
        self._nodes, self._voter = np.unique(sources, return_inverse=True)
        self._targets = targets
        self._weights = weights
        self._sees_new = sees_new
        self._inner = np.flatnonzero(sees_new & np.isin(targets, self._nodes))
        self._awaited = np.searchsorted(self._nodes, targets[self._inner])
        self._seen = np.full(len(targets), _NULL_CLASS - 1)

    def vote(self, classes: np.ndarray, before: np.ndarray) -> None:
        """Update ``classes`` until no node sees anything else than at its last vote."""
        while True:
            seen = np.where(
                self._sees_new, classes[self._targets], before[self._targets]
            )
            if not (is_news := seen != self._seen).any():
                return
            has_news = np.zeros(len(self._nodes), bool)
            has_news[self._voter[is_news]] = True
            counted = has_news[self._voter]
            voters, winners = _elect_classes(
                self._voter[counted], seen[counted], self._weights[counted]
            )
            elected, self._seen = classes[self._nodes], seen
            elected[voters] = winners

            # A node that copied a node it waits for will most likely copy its new class too.
            waiting = self._voter[self._inner]
            leader = np.arange(len(elected))
            copied = seen[self._inner] == elected[waiting]
            leader[waiting[copied]] = self._awaited[copied]
            classes[self._nodes] = elected[_find_roots(leader)]


def _find_last_change_passes(history: np.ndarray) -> np.ndarray:
    pass_nos = np.arange(1, len(history), dtype=np.int32)[:, None]
    return (pass_nos * (history[1:] != history[:-1])).max(axis=0, initial=0)


def _batch_by_dependency_depth(
    sources: np.ndarray, targets: np.ndarray, place: np.ndarray
) -> list[np.ndarray]:
    """The edges in batches by the longest line of nodes that their source waits for."""
    waits = np.flatnonzero(place[targets] < place[sources])
    waits = waits[np.argsort(place[sources[waits]])]
    depths = [0] * len(place)
    for source, target in zip(sources[waits].tolist(), targets[waits].tolist()):
        if depths[source] <= depths[target]:
            depths[source] = depths[target] + 1
    depth = np.array(depths)[sources]
    order = np.argsort(depth << 32 | sources)
    starts = np.flatnonzero(np.diff(depth[order], prepend=-1))
    ends_wave = np.diff(np.append(starts, len(order)) // _EDGES_PER_WAVE) > 0
    return np.split(order, starts[1:][ends_wave[:-1] | ends_wave[1:]])


def _elect_classes(
    voters: np.ndarray,
    classes: np.ndarray,
    weights: np.ndarray,
    above: float = WINNING_TOTAL,
) -> tuple[np.ndarray, np.ndarray]:
    """``voting.elect``: the distinct voters, and the class that each of them elects."""
    ballots, ballot_of = np.unique(voters << 32 | (classes + 1), return_inverse=True)
    voters = ballots >> 32
    classes = (ballots & 0xFFFFFFFF) - 1
    totals = np.rint(np.bincount(ballot_of, weights) * SCORE_SCALE) / SCORE_SCALE

    starts_voter = np.diff(voters, prepend=-1) > 0
    best = np.maximum.reduceat(totals, np.flatnonzero(starts_voter))
    tied = np.flatnonzero(totals == best[np.cumsum(starts_voter) - 1])
    first = tied[np.diff(voters[tied], prepend=-1) > 0]
    return voters[first], np.where(totals[first] > above, classes[first], _NULL_CLASS)
