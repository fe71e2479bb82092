"""Brute-force reference implementations for validating the Spark jobs on small inputs."""

import math
from collections import Counter, defaultdict

from synweave.settings import DEFAULT_SETTINGS


def filter_valid_rows(rows):
    return [row for row in rows if None not in row and math.isfinite(row[-1])]


def build_adjacency(edges):
    neighbours = defaultdict(set)
    for a, b, *_ in edges:
        if None not in (a, b) and a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    return dict(neighbours)


def group_by_label(labels):
    """Return sorted groups of nodes that share a label."""
    groups = defaultdict(list)
    for node in sorted(labels):
        groups[labels[node]].append(node)
    return list(groups.values())


def components(edges):
    """Map each node to the smallest node in its connected component."""
    neighbours = build_adjacency(edges)
    component_ids = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def compute_votes(edges, weighting):
    """Return each source node's ``(target, vote)`` pairs under the given weighting."""
    degree = Counter(u for u, _, _ in edges)
    votes_by_node = defaultdict(list)
    for u, v, weight in edges:
        divisor = {
            "TOP": 1,
            "DIST_LOG": math.log(degree[v] + 1),
            "DIST_NOLOG": degree[v],
        }
        if divisor[weighting]:
            votes_by_node[u].append((v, weight / divisor[weighting]))
    return votes_by_node


def select_label(neighbour_votes, labels):
    votes_by_label = defaultdict(list)
    for target, vote in neighbour_votes:
        if target in labels:
            votes_by_label[labels[target]].append(vote)
    totals = {
        label: round(math.fsum(votes), 9) for label, votes in votes_by_label.items()
    }
    max_total = max(totals.values(), default=-1)
    best_labels = [label for label, total in totals.items() if total == max_total]
    return None if max_total <= -1 or None in best_labels else min(best_labels)


def propagate_labels_synchronously(edges, labels, steps, weighting="TOP"):
    votes_by_node = compute_votes(edges, weighting)
    for _ in range(steps):
        labels = {
            node: select_label(neighbour_votes, labels)
            for node, neighbour_votes in votes_by_node.items()
            if any(target in labels for target, _ in neighbour_votes)
        }
    return labels


def propagate_labels_sequentially(edges, update_order, max_passes, weighting="TOP"):
    """Return the final labels and the number of passes that changed at least one label."""
    votes_by_node = compute_votes(edges, weighting)
    labels = {node: node for node in update_order}
    for pass_index in range(max_passes):
        previous_labels = dict(labels)
        for node in update_order:
            labels[node] = select_label(votes_by_node[node], labels)
        if labels == previous_labels:
            return labels, pass_index
    return labels, max_passes


def cluster_ego_networks(edges, settings=DEFAULT_SETTINGS, ranks=None):
    """Return ``{word: {member: label}}``. Optional ``ranks[word, member]`` sets the update order."""
    out_edges = defaultdict(list)
    for edge in edges:
        out_edges[edge[0]].append(edge)
    labels_by_word = {}
    for word in list(out_edges):
        members = {target for _, target, _ in out_edges[word]}
        ego_edges = [
            edge
            for member in members
            for edge in out_edges[member]
            if edge[1] in members
        ]
        if settings.repeats != "keep":
            weights_by_pair, agg_fn = (
                defaultdict(list),
                {"sum": sum, "max": max}[settings.repeats],
            )
            for u, v, weight in ego_edges:
                weights_by_pair[u, v].append(weight)
            ego_edges = [
                (*pair, agg_fn(weights)) for pair, weights in weights_by_pair.items()
            ]
        update_order = sorted(
            members, key=lambda member: ranks[word, member] if ranks else member
        )
        labels_by_word[word], _ = propagate_labels_sequentially(
            ego_edges, update_order, settings.local_steps, settings.local_weighting
        )
    return labels_by_word


def senses(edges, settings=DEFAULT_SETTINGS, ranks=None):
    """Induce word senses and return them as ``{(word, smallest member): context}``."""
    max_weights = {(u, v): weight for u, v, weight in sorted(edges)}
    contexts = {}
    for word, labels in cluster_ego_networks(edges, settings, ranks).items():
        if settings.split_unattached:
            labels = {
                member: (member,) if label is None else label
                for member, label in labels.items()
            }
        for group in group_by_label(labels):
            contexts[word, group[0]] = {
                member: max_weights[word, member] for member in group
            }
    return contexts


def sense_links(contexts):
    senses_by_word = defaultdict(list)
    for sense in sorted(contexts):
        senses_by_word[sense[0]].append(sense)
    norms = {
        sense: math.hypot(*context.values()) for sense, context in contexts.items()
    }

    sense_edges = []
    for sense, context in contexts.items():
        query = context | {sense[0]: 1.0}
        query_norm = math.hypot(*query.values())
        for neighbour, weight in context.items():
            ranking = []
            for candidate in filter(norms.get, senses_by_word[neighbour]):
                common = query.keys() & contexts[candidate].keys()
                dot_product = math.fsum(
                    query[word] * contexts[candidate][word] for word in common
                )
                ranking.append(
                    (-round(dot_product / query_norm / norms[candidate], 9), candidate)
                )
            if ranking and min(ranking)[0] < 0:
                sense_edges.append((sense, min(ranking)[1], weight))
    return sense_edges


def induce_synsets(edges, settings=DEFAULT_SETTINGS, order_fn=sorted, ranks=None):
    """Return ``(synset_id, size, words)`` rows. ``order_fn`` orders senses for sequential updates."""
    contexts = senses(edges, settings, ranks)
    sense_edges = sense_links(contexts)
    propagation_args = (settings.global_steps, settings.global_weighting)
    if settings.global_mode == "in_turn":
        labels, _ = propagate_labels_sequentially(
            sense_edges, order_fn(contexts), *propagation_args
        )
    else:
        labels = propagate_labels_synchronously(
            sense_edges, {sense: sense for sense in contexts}, *propagation_args
        )
    synsets = [tuple(word for word, _ in group) for group in group_by_label(labels)]
    synsets.sort(key=lambda words: (-len(words), words))
    return [(synset_id, len(words), words) for synset_id, words in enumerate(synsets)]


def apply_edge_changes(edges, changes):
    """Apply the valid changes in event-time order and return one edge per pair."""
    graph = {(u, v): weight for u, v, weight in sorted(filter_valid_rows(edges))}
    non_null_changes = [row for row in changes if None not in (row[1], row[4], row[5])]
    for _, _, _, op, src, dst, weight in sorted(
        non_null_changes, key=lambda row: (row[1], row[0])
    ):
        if op == "delete":
            graph.pop((src, dst), None)
        elif op == "upsert" and filter_valid_rows([(weight,)]):
            graph[src, dst] = weight
    return [(*pair, weight) for pair, weight in graph.items()]
