"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages but the last preserve the input columns. See the operators' docstrings for how nulls,
empty texts and duplicate rows are handled. Empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synweave.llm.inputs import read_corpus_table
from synweave.llm.language import fit_language_model, filter_by_language
from synweave.llm.line_dedup import drop_repeated_lines
from synweave.llm.packing import pack_documents
from synweave.llm.pseudonyms import pseudonymise, get_or_create_session_key
from synweave.llm.simhash import drop_near_duplicates
from synweave.scratch import release, materialize_result


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the languages present in the ``lang`` column.

    Documents are classified by their text alone. Null texts and texts with no letters are dropped.
    """
    return filter_by_language(docs, fit_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicate line only in the first document containing it. No rows are dropped."""
    return _restore_columns(drop_repeated_lines(_select_texts(docs)), docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate group. Empty texts form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def replace_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymise personal identifiers (PII) using the session key. No rows are dropped."""
    return _restore_columns(
        pseudonymise(_select_texts(docs), get_or_create_session_key(spark)), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence."""
    return pack_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("pii", replace_identifiers),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_result(stage)(spark, docs, sf_dir)
        release(previous_docs)
    return docs


def _select_texts(docs: DataFrame) -> DataFrame:
    """Select ids and texts, nesting other columns so they can't collide with operator output."""
    other_columns = [
        F.col(_quote_identifier(name)) for name in docs.columns if name != "text"
    ]
    return docs.select("doc_id", "text", F.struct(*other_columns).alias("others"))


def _restore_columns(edited: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of ``docs`` around the edited text and recompute ``n_chars``."""
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.coalesce(length, columns["n_chars"])
    return edited.select(*(column.alias(name) for name, column in columns.items()))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
