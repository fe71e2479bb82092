"""Cross-polytope hashing (Andoni et al. 2015, "Practical and optimal LSH for angular distance").

Each hash rotates a vector with three rounds of random sign flips and a fast Hadamard transform,
then returns the nearest signed axis. A bucket key combines several hashes. Multi-probing also
assigns a vector to its next closest buckets, which reduces the number of tables needed.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

MIN_AXES = 64
MAX_HASHES = 20

# Allowed collisions with unrelated vectors, per vector and table. Vectors are considered unrelated
# if they are more than twice the threshold angle apart.
RANDOM_COLLISIONS_PER_TABLE = 0.5

_ROTATION_ROUNDS = 3
_VECTOR_BATCH_SIZE = 256
_TRIAL_PAIRS = 2000
_TRIAL_TABLES = 8
_MIN_COLLISION_COUNT = 100
# An odd multiplier that mixes a sequence of hashes into 64 bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class CrossPolytopeHash:
    hashes: int
    tables: int
    probes: int
    seed: int = 0

    @classmethod
    def for_corpus(
        cls,
        n_vectors: int,
        dimension: int,
        min_cosine: float,
        miss_rate: float,
        probes: int,
        sample: np.ndarray | None = None,
    ) -> "CrossPolytopeHash":
        """Tune the hasher for a false negative rate of about ``miss_rate`` at ``min_cosine``.

        The rate holds for any corpus size. Larger corpora use more hashes per bucket key, so that
        unrelated vectors rarely collide. Anisotropic embeddings need even more, as estimated from a
        ``sample`` of unit vectors. Per-table recall is then measured on random pairs at the
        threshold angle.
        """
        n_hashes = math.ceil(
            math.log(2000 * max(n_vectors, 1), 2 * _padded_dimension(dimension))
        )
        if sample is not None:
            unrelated = sample @ sample.T < 2 * min_cosine**2 - 1
            collisions, decay = unrelated.sum(), 0.0
            for trial_hashes in range(1, MAX_HASHES + 1):
                # Once collisions are too rare to measure, extrapolate with the last decay rate.
                if collisions >= _MIN_COLLISION_COUNT:
                    decay = (
                        cls(trial_hashes, 1, probes)._meetings(sample, unrelated)
                        / collisions
                    )
                collisions *= decay
                if (
                    collisions / unrelated.size * n_vectors
                    <= RANDOM_COLLISIONS_PER_TABLE
                ):
                    break
            n_hashes = max(n_hashes, trial_hashes)
        one_table = cls(n_hashes, 1, probes)
        first, orthogonal = np.random.default_rng(0).normal(
            size=(2, _TRIAL_PAIRS, _padded_dimension(dimension))
        )
        first = l2_normalise(first)
        orthogonal = l2_normalise(
            orthogonal - first * np.vecdot(first, orthogonal)[:, None]
        )
        second = min_cosine * first + math.sqrt(1 - min_cosine**2) * orthogonal
        matches = (
            one_table.buckets(first)[:, :, None]
            == one_table.buckets(second)[:, None, :]
        )
        recall = (matches.any(axis=(1, 2)).sum() + 1) / (_TRIAL_PAIRS + 2)
        return replace(one_table, tables=math.ceil(math.log(miss_rate, 1 - recall)))

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the keys of each unit vector's ``probes`` most likely buckets in each table."""
        keys = np.empty((len(unit_vectors), self.tables, self.probes), np.uint64)
        shape = (
            self.tables,
            _ROTATION_ROUNDS,
            _padded_dimension(unit_vectors.shape[1]),
            self.hashes,
            1,
        )
        signs = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        for start in range(0, len(unit_vectors), _VECTOR_BATCH_SIZE):
            batch = slice(start, start + _VECTOR_BATCH_SIZE)
            for table in range(self.tables):
                keys[batch, table] = self._probe(
                    _rotate(unit_vectors[batch], signs[table]), table
                )
        return keys.reshape(len(unit_vectors), -1).view(np.int64)

    def _meetings(self, unit_vectors: np.ndarray, pair_mask: np.ndarray) -> float:
        """Return the mean number of pairs in ``pair_mask`` that collide per table."""
        total = 0
        for seed in range(_TRIAL_TABLES):
            keys = replace(self, seed=seed).buckets(unit_vectors).ravel()
            order = np.argsort(keys)
            collided = np.zeros_like(pair_mask)
            bounds = np.append(np.unique(keys[order], return_index=True)[1], len(keys))
            for bucket in np.flatnonzero(np.diff(bounds) > 1):
                rows = order[bounds[bucket] : bounds[bucket + 1]] // self.probes
                collided[np.ix_(rows, rows)] = True
            total += np.count_nonzero(collided & pair_mask)
        return total / _TRIAL_TABLES

    def _probe(self, rotations: np.ndarray, table: int) -> np.ndarray:
        """Find the best ``probes`` bucket keys by beam search, adding one hash at a time."""
        n_vectors = rotations.shape[1]
        keys, costs = np.full((n_vectors, 1), table + 1, np.uint64), np.zeros(
            (n_vectors, 1)
        )
        for rotated in rotations:
            axes = np.argsort(-np.abs(rotated), axis=1, kind="stable")[:, : self.probes]
            nearest = np.take_along_axis(rotated, axes, axis=1)
            vertices = (2 * axes + (nearest < 0)).astype(np.uint64)
            gaps = np.square(np.abs(nearest[:, :1]) - np.abs(nearest))
            keys = (keys[:, :, None] * _HASH_MULTIPLIER + vertices[:, None, :]).reshape(
                n_vectors, -1
            )
            costs = (costs[:, :, None] + gaps[:, None, :]).reshape(n_vectors, -1)
            best = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys, costs = (
                np.take_along_axis(values, best, axis=1) for values in (keys, costs)
            )
        return keys


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, dividing by its largest component first to avoid overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along axis 0, of power-of-two length."""
    result = np.ascontiguousarray(values / math.sqrt(len(values)))
    for level in range(len(values).bit_length() - 1):
        halves = result.reshape(1 << level, 2, -1)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return result


def _rotate(unit_vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Apply one table's rotations to every vector, returning shape ``(hash, vector, axis)``."""
    rotated = np.zeros((signs.shape[1], 1, len(unit_vectors)), np.float32)
    rotated[: unit_vectors.shape[1], 0] = unit_vectors.T
    for flips in signs:
        rotated = hadamard_transform(rotated * flips)
    return np.ascontiguousarray(rotated.transpose(1, 2, 0))


def _padded_dimension(dimension: int) -> int:
    return max(MIN_AXES, 1 << (dimension - 1).bit_length())
