"""Format-preserving pseudonymisation of personal identifiers, using built-in Spark functions.

A card number maps to another number with a valid check digit, and a date to another valid date.
For a given key the mapping is deterministic and one-to-one, so documents that shared a value still
do. No shuffle or lookup table is needed.
"""

import logging
import secrets
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from synweave.llm.columns import let, unique_column_name
from synweave.llm.feistel import permute
from synweave.llm.identifiers import FORMATS, Format

KEY_SETTING = "spark.synweave.pseudonyms.secret"
KINDS = frozenset(fmt.kind for fmt in FORMATS)

# Candidates per chunk. Rewriting in chunks avoids copying the whole text for every candidate.
_CHUNK_SIZE = 256
_REWRITE_STATE_SCHEMA = (
    "struct<text: string, covered: int, replaced: bigint, kinds: array<string>>"
)

log = logging.getLogger(__name__)

_default_key: str | None = None


def set_default_key(key: str | None) -> None:
    """Set the fallback key for sessions that don't configure ``KEY_SETTING``."""
    global _default_key
    _default_key = key


def get_or_create_session_key(spark: SparkSession) -> str:
    """Return the session's ``KEY_SETTING`` or the default key; if neither exists, set a random one."""
    key = spark.conf.get(KEY_SETTING, None) or _default_key
    if not key:
        log.warning(
            "%s is not set: these pseudonyms will match no other run's", KEY_SETTING
        )
        spark.conf.set(KEY_SETTING, key := secrets.token_hex(32))
    return key


def pseudonymise(
    docs: DataFrame, key: str, kinds: Collection[str] = KINDS
) -> DataFrame:
    """Replace the identifiers in ``text``; add ``n_replaced`` and the sorted ``replaced_kinds``.

    Invalid candidates are left unchanged: card numbers or IBANs with a wrong check digit, and
    impossible dates, addresses or social security numbers. All candidates are validated first; if
    valid ones overlap, the leftmost is replaced. Null and empty texts pass through with no
    replacements. Texts and secrets may have any length, and duplicate rows get identical output.
    Other columns are preserved unless an output column overwrites them. Empty input produces
    empty output.

    Anyone with ``key`` can reverse the pseudonyms. The key appears in the query plan, so plans and
    event logs must be protected like the key itself.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    if not kinds or not KINDS.issuperset(kinds):
        raise ValueError(f"kinds must be some of {', '.join(sorted(KINDS))}")
    formats = [fmt for fmt in FORMATS if fmt.kind in kinds]
    # A candidate must not be part of a longer word or number, but a time may follow a date.
    alternation = "|".join(dict.fromkeys(fmt.pattern for fmt in formats))
    start_pattern = rf"(?<![\p{{Ll}}\p{{Lu}}\d])(?=({alternation})(?:(?![\p{{Ll}}\p{{Lu}}\d])|(?=T\d)))"

    # Cheap prefilter: most texts contain no digit or "@" and can skip the full regex.
    search_text = F.when(F.col("text").rlike("[0-9@]"), F.col("text")).otherwise("")
    candidates = F.regexp_extract_all(search_text, F.lit(start_pattern), 1)

    def replace_matches(matches: Column) -> Column:
        # Prepend a space so that there is always a segment before the first candidate.
        segments = F.split(F.concat(F.lit(" "), "text"), start_pattern)
        rewritten = let(
            segments, lambda bound: _rewrite_text(bound, matches, formats, key)
        )
        return F.when(F.exists(matches, lambda match: match.isNotNull()), rewritten)

    temp_col = unique_column_name(docs, "outcome")
    validated = F.transform(
        candidates, lambda candidate: _match_valid_format(candidate, formats)
    )
    output_cols = {
        "text": F.coalesce(F.substr(F.col(temp_col).text, F.lit(2)), "text"),
        "n_replaced": F.coalesce(F.col(temp_col).replaced, F.lit(0)),
        "replaced_kinds": F.sort_array(F.coalesce(F.col(temp_col).kinds, F.array())),
    }
    return (
        docs.withColumn(temp_col, let(validated, replace_matches))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def _match_valid_format(candidate: Column, formats: Sequence[Format]) -> Column:
    """Return the index (``form``) and ``value`` of the first format that validates, or null."""

    def match_format(index: int, fmt: Format) -> Column:
        def build_match(value: Column) -> Column:
            match = F.struct(F.lit(index).alias("form"), value.alias("value"))
            return F.when(value.isNotNull(), match)

        matches_pattern = candidate.rlike(f"^(?:{fmt.pattern})$")
        return F.when(matches_pattern, let(fmt.valid_part(candidate), build_match))

    return F.coalesce(*(match_format(index, fmt) for index, fmt in enumerate(formats)))


def _rewrite_text(
    segments: Column, matches: Column, formats: Sequence[Format], key: str
) -> Column:
    """Rewrite a text that has been split into ``segments`` before each candidate.

    Returns the final ``_REWRITE_STATE_SCHEMA`` struct. ``covered`` is the number of upcoming
    characters to skip because they belong to an identifier that was already replaced.
    """

    def build_state(*fields: Column) -> Column:
        return F.struct(*fields).cast(_REWRITE_STATE_SCHEMA)

    def append_segment(acc: Column, index: Column) -> Column:
        segment = segments[index + 1]
        candidate = matches[index]

        def next_state(
            prefix: Column, covered: Column, replaced: Column, kinds: Column
        ) -> Column:
            text = F.concat(acc.text, prefix, F.substr(segment, covered + 1))
            return build_state(
                text, F.greatest(covered - F.length(segment), F.lit(0)), replaced, kinds
            )

        kind = F.lit([fmt.kind for fmt in formats])[candidate.form]
        pseudonym = let(
            candidate, lambda bound: _generate_pseudonym(bound, kind, formats, key)
        )
        kinds = F.array_union(acc.kinds, F.array(kind))
        on_replace = next_state(
            pseudonym, F.length(candidate.value), acc.replaced + 1, kinds
        )
        on_skip = next_state(F.lit(""), acc.covered, acc.replaced, acc.kinds)
        return F.when(candidate.isNotNull() & (acc.covered == 0), on_replace).otherwise(
            on_skip
        )

    def append_chunk(acc: Column, start: Column) -> Column:
        def merge_text(chunk_state: Column) -> Column:
            return chunk_state.withField("text", F.concat(acc.text, chunk_state.text))

        indices = F.sequence(start, F.least(start + _CHUNK_SIZE, F.size(matches)) - 1)
        return F.aggregate(
            indices, acc.withField("text", F.lit("")), append_segment, merge_text
        )

    starts = F.sequence(F.lit(0), F.size(matches) - 1, F.lit(_CHUNK_SIZE))
    return F.aggregate(
        starts, build_state(segments[0], F.lit(0), F.lit(0), F.array()), append_chunk
    )


def _generate_pseudonym(
    match: Column, kind: Column, formats: Sequence[Format], key: str
) -> Column:
    def dispatch_format(func: Callable[[Format], Column]) -> Column:
        return F.coalesce(
            *(F.when(match.form == i, func(fmt)) for i, fmt in enumerate(formats))
        )

    permuted = permute(
        dispatch_format(lambda fmt: fmt.read(match.value)), key, kind
    ).value
    return let(
        permuted,
        lambda bound: dispatch_format(lambda fmt: fmt.write(match.value, bound)),
    )
