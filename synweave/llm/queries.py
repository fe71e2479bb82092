"""Queries that apply the corpus operators to the full tables in a data directory.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang), ``pages`` (page_id,
url, html) and ``embeddings`` (vec_id, embedding, label).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synweave.llm.bpe import with_token_ids
from synweave.llm.collocations import mine_collocations
from synweave.llm.columns import null_to_empty
from synweave.llm.deviations import compute_exact_sums, with_deviation
from synweave.llm.embedding_dedup import find_embedding_groups
from synweave.llm.exact_dedup import mark_exact_duplicates, normalise_whitespace
from synweave.llm.html_text import with_main_text
from synweave.llm.inputs import read_corpus_table
from synweave.llm.language import fit_language_model, with_language
from synweave.llm.line_dedup import drop_repeated_lines
from synweave.llm.minhash import find_minhash_groups
from synweave.llm.packing import chunk_documents, assign_sequence_positions
from synweave.llm.pseudonyms import pseudonymise, get_or_create_session_key
from synweave.llm.simhash import find_simhash_groups
from synweave.llm.whitening import fit_whitening, identity_error, with_whitened
from synweave.scratch import materialize


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length."""
    pages = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the third marked ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predicted = with_language(docs, fit_language_model(docs.filter(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.8 over five-word shingles."""
    return find_minhash_groups(_read_texts(spark, data_dir))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return with_token_ids(_read_texts(spark, data_dir), decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and the remaining text's digest."""
    return drop_repeated_lines(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def sequence_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk within 2048-token training sequences."""
    return assign_sequence_positions(
        chunk_documents(_read_texts(spark, data_dir)).drop("token_ids")
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the personal identifiers in each text using the session key."""
    return pseudonymise(_read_texts(spark, data_dir), get_or_create_session_key(spark))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and group (Hamming distance <= 2)."""
    return find_simhash_groups(_read_texts(spark, data_dir))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and group within its label, at cosine similarity >= 0.98."""
    return find_embedding_groups(read_corpus_table(spark, data_dir, "embeddings"))


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2000 phrases of two to four words that occur at least 30 times.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts of its
    lowest-scoring split, and ``n`` is the language's total word count.
    """
    collocations = mine_collocations(read_corpus_table(spark, data_dir, "documents"))
    return collocations.toDF("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group and text digest after normalising whitespace."""
    docs = _read_texts(spark, data_dir).withColumn(
        "text_sha256", F.sha2(normalise_whitespace("text"), 256)
    )
    marked = mark_exact_duplicates(docs)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def whitened_components(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Whiten quantised vectors ``(vec_id, embedding)``, with a row per valid vector and component.

    Each ``whitened`` value comes with audit metrics: the vector count ``n``, the ``deviation``
    (exact squared distance from the mean times ``n`` squared, null on 64-bit overflow), the
    component's ``explained`` variance ratio, and the ``identity_error`` of the result.
    """
    whitening = fit_whitening(vectors, components)
    n = whitening.moments.count
    dimension = len(whitening.moments.origin)
    deviations = with_deviation(vectors, n, compute_exact_sums(vectors, dimension))
    whitened = with_whitened(deviations, whitening).select(
        "vec_id", "deviation", "whitened"
    )
    whitened = materialize(whitened)
    explained = F.lit(whitening.explained.tolist()).cast("array<double>")
    return whitened.selectExpr(
        "vec_id", "deviation", "posexplode(whitened) AS (place, y)"
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.col("y").alias("whitened"),
        F.get(explained, "place").alias("explained"),
        F.lit(identity_error(whitened)).alias("identity_error"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
