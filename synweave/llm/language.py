"""Document language identification with a byte-level recurrent network.

Each text is lowercased and split into windows. A bidirectional GRU predicts language probabilities
for every byte, which are then averaged over all of the document's letter bytes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synweave.llm.batches import with_computed_columns
from synweave.llm.columns import unique_column_name
from synweave.llm.gru import ByteGRU

UNDETERMINED = "und"
WINDOW_BYTES = 64

# Windows per inference batch: large enough to vectorize well, small enough to fit the CPU cache.
_WINDOW_BATCH_SIZE = 512
_LETTER = r"\p{L}"
_IS_LETTER_BYTE = np.array([byte >= 0x80 or chr(byte).isalpha() for byte in range(256)])


@dataclass(frozen=True)
class TrainingSettings:
    """Model hyperparameters and training sample limits.

    The sample contains at most ``max_documents`` documents, with an equal quota per language.
    Training windows are sampled at random offsets. More than ``max_languages`` distinct labels
    raise an error. The defaults suit a few languages; increase ``hidden_units`` and ``steps`` to
    support more.
    """

    max_documents: int = 8000
    max_languages: int = 500
    hidden_units: int = 8
    steps: int = 200
    batch_windows: int = 64
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteGRU

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its probability."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(
            pc.match_substring_regex(texts, _LETTER).fill_null(False)
        )
        if self.languages and len(valid_indices):
            probs = self._pooled(_to_lowercase_bytes(texts.take(valid_indices)))
            predictions[valid_indices] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[valid_indices] = probs.max(axis=1).round(4)
        return predictions, scores

    def _pooled(self, texts: list[bytes]) -> np.ndarray:
        window_counts = [-(-len(text) // WINDOW_BYTES) for text in texts]
        padded = b"".join(
            text.ljust(n * WINDOW_BYTES) for text, n in zip(texts, window_counts)
        )
        windows = np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)

        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
            batch = np.ascontiguousarray(windows[batch_slice].T)
            byte_probs = (
                self.network.probabilities(batch) * _IS_LETTER_BYTE[batch][:, None]
            )
            np.add.at(
                totals,
                text_indices[batch_slice],
                byte_probs.sum(axis=0).T.astype(float),
            )
        return totals / totals.sum(axis=1, keepdims=True)


def fit_language_model(
    docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on a bounded sample of documents.

    Documents with a null label or no letters are ignored; if none remain, the model has no
    languages. Sampling uses a hash of ``doc_id``, so the model is independent of row order and
    partitioning.
    """
    sample = _sample_training_passages(docs, settings)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(settings.seed)
    network = ByteGRU(len(languages), settings.hidden_units, rng)
    if len(languages) > 1:
        passages = _to_lowercase_bytes(sample["passage"])
        batches = _generate_training_batches(
            passages, labels, settings.batch_windows, rng
        )
        network.train(batches, settings.steps, settings.learning_rate)
    return LanguageModel(tuple(languages), network)


def with_language(
    docs: DataFrame,
    model: LanguageModel,
    language_col: str = "lang_pred",
    score_col: str = "score",
) -> DataFrame:
    """Add the predicted language (``language_col``) and its probability (``score_col``).

    A ``text`` that is null or has no letters gets ``und`` and a score of 0, as do all texts if the
    model has no languages. Ties are broken alphabetically. Texts are never truncated, and duplicate
    rows get identical results. Existing columns are preserved unless they share a name with an
    output column. Empty input returns an empty DataFrame.
    """

    def predict(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        return map(model.predict, batches)

    return with_computed_columns(
        docs, "text", predict, f"`{language_col}` STRING, `{score_col}` DOUBLE"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents predicted to be in one of ``languages`` with at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Texts that are null or have no letters
    are dropped. Matching rows are returned unchanged.
    """
    language_col = unique_column_name(docs, "language")
    score_col = unique_column_name(docs, "score")
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    is_match = F.col(language_col).isin(sorted(allowed_languages)) & (
        F.col(score_col) >= min_score
    )
    return (
        with_language(docs, model, language_col, score_col)
        .filter(is_match)
        .drop(language_col, score_col)
    )


def _sample_training_passages(docs: DataFrame, settings: TrainingSettings) -> pa.Table:
    """Sample ``(lang, passage)`` windows at random offsets, roughly as many as training needs."""
    labelled = docs.filter(F.col("lang").isNotNull())
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(settings.max_languages + 1).collect()
    )
    if len(doc_counts) > settings.max_languages:
        raise ValueError(
            f"the documents have more than {settings.max_languages} languages"
        )

    count_map = F.create_map(*map(F.lit, chain(*doc_counts.items()))).cast(
        "map<string, bigint>"
    )
    doc_hash = F.xxhash64("doc_id", F.lit(settings.seed))
    # Approximate the document's rank in a random ordering of the documents in its language.
    approx_rank = (doc_hash / 2.0**64 + 0.5) * count_map[F.col("lang")]
    quota = max(settings.max_documents // max(len(doc_counts), 1), 1)
    expected_docs = max(sum(min(count, quota) for count in doc_counts.values()), 1)
    windows_per_doc = -(-settings.steps * settings.batch_windows // expected_docs)

    def sample_window(index: Column) -> Column:
        num_starts = F.greatest(F.length("text") - WINDOW_BYTES, F.lit(0)) + 1
        start = F.pmod(F.xxhash64(doc_hash, index), num_starts).cast("int")
        return F.substring("text", start + 1, WINDOW_BYTES)

    sampled_docs = labelled.filter(
        (approx_rank <= quota) & F.col("text").rlike(_LETTER)
    )
    passages = F.transform(
        F.sequence(F.lit(1), F.lit(windows_per_doc)), sample_window
    ).alias("passages")
    sample = sampled_docs.select(approx_rank.alias("place"), "lang", passages)
    sample = sample.orderBy(*sample.columns).limit(settings.max_documents)
    return sample.select("lang", F.explode("passages").alias("passage")).toArrow()


def _generate_training_batches(
    passages: list[bytes], labels: np.ndarray, batch_size: int, rng: np.random.Generator
) -> Iterator[tuple]:
    """Yield batches of random windows indefinitely, truncating some to simulate short texts."""
    lengths = np.array([len(passage) for passage in passages])
    while True:
        indices = rng.integers(len(passages), size=batch_size)
        widths = np.minimum(rng.integers(4, 2 * WINDOW_BYTES, batch_size), WINDOW_BYTES)
        starts = rng.integers(np.maximum(lengths[indices] - widths, 0) + 1)
        padded = b"".join(
            passages[index][start : start + width].ljust(WINDOW_BYTES)
            for index, start, width in zip(indices, starts, widths)
        )
        windows = np.frombuffer(padded, np.uint8).reshape(batch_size, WINDOW_BYTES).T
        yield windows, labels[indices], _IS_LETTER_BYTE[windows]


def _to_lowercase_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
