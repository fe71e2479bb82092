"""Format conversations containing text, images, audio and documents as training text.

A turn is a list of typed parts. A visitor flattens them into text with a placeholder for each
attachment, and records what the placeholder refers to and how many tokens a model expands it to:

    <s>[SYS]Be brief.[/SYS][INST]What is <image>?[/INST][REPLY]A kite.</s>

Any other role is written as ``[ROLE]name[TEXT]...[/ROLE]``. Control strings in the content are
escaped by adding a backslash after the opening bracket, even if backslashes are already present.
This prevents content from injecting a turn and lets all text round-trip exactly.
"""

import hashlib
import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import cycle, groupby
from operator import itemgetter
from pathlib import Path

import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synweave.llm.batches import map_records
from synweave.llm.columns import null_to_empty
from synweave.llm.inputs import SPLIT_PATTERN, read_ranks

PART_SCHEMA = (
    "STRUCT<type: STRING, text: STRING, uri: STRING, width: INT, height: INT, seconds: DOUBLE, "
    "pages: INT>"
)
SEGMENT_SCHEMA = (
    "conv_id BIGINT, block BIGINT, segment INT, n_turns BIGINT, n_tokens BIGINT, text STRING, "
    "loss_spans ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>, "
    "attachments ARRAY<STRUCT<type: STRING, uri: STRING, start: BIGINT, n_tokens: BIGINT>>"
)

# Control strings of the chat template.
_BOS_TOKEN = "<s>"
_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_ROLE = "[ROLE]"
_TEXT = "[TEXT]"
_END_ROLE = "[/ROLE]"
_CONTROL_NAME = (
    r"(?:/?s|image|audio|document|file)>|(?:/?SYS|/?INST|REPLY|/?ROLE|TEXT)\]"
)

_NEEDS_ESCAPE = re.compile(rf"([<\[])(?=\\*(?:{_CONTROL_NAME}))")
_ESCAPED = re.compile(rf"([<\[])\\(?=\\*(?:{_CONTROL_NAME}))")
_TURN_PATTERN = re.compile(
    r"(\[(?:SYS|INST|REPLY)\]|\[ROLE\](.*?)\[TEXT\])(.*?)(?:\[/(?:SYS|INST|ROLE)\]|</s>)",
    re.DOTALL,
)

# Match a long whitespace run. Like the split pattern, exclude its last character if a word follows.
_LONG_WHITESPACE_CHARS = 10_000
_LONG_WHITESPACE_PATTERN = regex.compile(
    rf"(?<!\s)(\s{{{_LONG_WHITESPACE_CHARS},}})(?!\S)"
)


@dataclass(frozen=True)
class AttachmentTokenCosts:
    """Token costs per attachment type, with defaults for attachments of unknown size."""

    patch_pixels: int = 28
    max_image_tokens: int = 1024
    audio_tokens_per_second: int = 25
    assumed_seconds: float = 30.0
    page_tokens: int = 576


def text_to_parts(text: Column | str) -> Column:
    """Build the ``parts`` array for a text-only turn."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART_SCHEMA))


def format_conversations(
    turns: DataFrame,
    ranks_path: str | Path | None = None,
    token_costs: AttachmentTokenCosts = AttachmentTokenCosts(),
    block_turns: int = 256,
    segment_chars: int = 1_000_000,
) -> DataFrame:
    """Format ``(conv_id, turn, role, parts)`` rows as ``SEGMENT_SCHEMA`` rows.

    A typical conversation produces one segment. ``loss_spans`` are the code point ranges of
    assistant text, and ``attachments`` are in placeholder order. ``n_tokens`` counts text using the
    rank file, each control string as one token and each attachment at its expanded size.

    A conversation does not have to fit in one task. Each block of ``block_turns`` turn numbers is
    formatted independently, and a new segment starts at the first turn after ``segment_chars``
    characters; turns are never split. Concatenating segments in order of ``block`` (nulls last) and
    ``segment`` gives the same text regardless of how the conversation was split.

    Null texts, roles and parts are treated as empty, and null turn numbers sort last. Ties on turn
    number are broken by role and content, and duplicate rows are kept as duplicate turns. Rows with
    a null ``conv_id`` form one conversation. A part of unknown type becomes ``<file>``. Extra
    columns are ignored, and empty input produces empty output.
    """
    ranks = turns.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def format_blocks(rows: Iterator[dict]) -> Iterator[dict]:
        tokenise = _build_tokenizer(ranks.value)
        for (conv_id, block), block_rows in groupby(
            rows, itemgetter("conv_id", "block")
        ):
            for segment, turn in enumerate(block_rows):
                writer = SegmentWriter(
                    tokenise, token_costs, opens=turn["role"] is None
                )
                turn = next(block_rows) if turn["role"] is None else turn
                while turn:
                    writer.write_turn(turn["role"], turn["parts"] or [])
                    turn = (
                        next(block_rows, None) if writer.chars < segment_chars else None
                    )
                yield {
                    "conv_id": conv_id,
                    "block": block,
                    "segment": segment,
                } | writer.record()

    block = F.floor(F.col("turn") / block_turns).alias("block")
    keyed = turns.select(
        "conv_id", block, "turn", null_to_empty("role").alias("role"), "parts"
    )
    # A sentinel row with a null role sorts before the first turn and marks the conversation start.
    sentinels = keyed.groupBy("conv_id").agg(F.min("block").alias("block"))
    ordered = (
        keyed.unionByName(sentinels, allowMissingColumns=True)
        .repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", "block", "turn", "role", "parts")
    )
    return map_records(ordered, format_blocks, SEGMENT_SCHEMA)


def _build_tokenizer(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    """Build a tokeniser that splits off long whitespace runs, which overflow tiktoken's regex."""
    text_encoding, whitespace_encoding = (
        tiktoken.Encoding(
            "chat", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        for pattern in (SPLIT_PATTERN, r"\s+")
    )

    def tokenise(text: str) -> list[int]:
        if len(text) < _LONG_WHITESPACE_CHARS:
            return text_encoding.encode_ordinary(text)
        parts = zip(
            cycle([text_encoding, whitespace_encoding]),
            _LONG_WHITESPACE_PATTERN.split(text),
        )
        return [
            token
            for encoding, part in parts
            for token in encoding.encode_ordinary(part)
        ]

    return tokenise


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse a formatted segment into ``(role, text)`` turns, keeping attachment placeholders."""
    roles = {start_marker: role for role, (start_marker, _) in _ROLE_MARKERS.items()}
    return [
        (roles.get(start_marker, unescape(name)), unescape(body))
        for start_marker, name, body in _TURN_PATTERN.findall(text)
    ]


def compute_conversation_digests(segments: DataFrame) -> DataFrame:
    """Compute checksums and counts to validate formatted conversations against their source.

    ``turns_sha256`` covers the role and text of each turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans. Hashing is
    sequential, so a single task streams through each conversation, one segment at a time.
    """
    count_columns = (
        "n_turns",
        "loss_chars",
        "formatted_chars",
        "n_tokens",
        "n_attachments",
    )

    def compute_digests(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, conv_segments in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            totals = {"conv_id": conv_id} | dict.fromkeys(count_columns, 0)
            for segment in conv_segments:
                totals["n_tokens"] += segment["n_tokens"]
                totals["n_attachments"] += len(segment["attachments"])
                totals["formatted_chars"] += len(segment["text"])
                for role, text in parse_turns(segment["text"]):
                    totals["n_turns"] += 1
                    turns_hash.update(f"{role}\n{text}\n".encode())
                for span in segment["loss_spans"]:
                    text = unescape(segment["text"][span["start"] : span["stop"]])
                    totals["loss_chars"] += len(text)
                    loss_hash.update(text.encode())
            yield totals | {
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
            }

    sort_keys = "conv_id", F.asc_nulls_last("block"), "segment"
    ordered = segments.repartition("conv_id").sortWithinPartitions(*sort_keys)
    schema = (
        "conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, "
        "loss_sha256 STRING, formatted_chars BIGINT, n_tokens BIGINT, n_attachments BIGINT"
    )
    return map_records(ordered, compute_digests, schema)


def escape(text: str) -> str:
    return _NEEDS_ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class SegmentWriter:
    """Visitor that builds one segment from the parts of consecutive turns."""

    def __init__(
        self,
        tokenise: Callable[[str], list],
        token_costs: AttachmentTokenCosts,
        opens: bool = True,
    ):
        self._tokenise = tokenise
        self._expansion = token_costs
        self.chars = self._tokens = self._turns = 0
        self._pieces: list[str] = []
        self._loss_spans: list[tuple[int, int]] = []
        self._attachments: list[tuple] = []
        # Buffer adjacent text parts and escape them together, as a control string could span parts.
        self._waiting_text: list[str] = []
        self._under_loss = False
        if opens:
            self._write(_BOS_TOKEN)

    def write_turn(self, role: str, parts: Iterable[dict | None]) -> None:
        start_marker, end_marker = _ROLE_MARKERS.get(role, (_TEXT, _END_ROLE))
        if role not in _ROLE_MARKERS:
            self._write(_ROLE)
            self._write(escape(role), len(self._tokenise(escape(role))))
        self._write(start_marker)
        self._under_loss = role == "assistant"
        for part in filter(None, parts):
            getattr(self, f"visit_{part['type'] or 'text'}", self.visit_file)(part)
        self._write_waiting_text()
        self._write(end_marker)
        self._turns += 1

    def visit_text(self, part: dict) -> None:
        self._waiting_text.append(part.get("text") or "")

    def visit_image(self, part: dict) -> None:
        sides = [_size(part, field) for field in ("width", "height")]
        patches = math.prod(
            math.ceil(side / self._expansion.patch_pixels) for side in sides
        )
        max_tokens = self._expansion.max_image_tokens
        self._attach("image", part, min(patches or max_tokens, max_tokens))

    def visit_audio(self, part: dict) -> None:
        seconds = _size(part, "seconds") or self._expansion.assumed_seconds
        self._attach(
            "audio", part, math.ceil(seconds * self._expansion.audio_tokens_per_second)
        )

    def visit_document(self, part: dict) -> None:
        self._attach(
            "document", part, (_size(part, "pages") or 1) * self._expansion.page_tokens
        )

    def visit_file(self, part: dict) -> None:
        self._attach("file", part, 1)

    def record(self) -> dict:
        return {
            "n_turns": self._turns,
            "n_tokens": self._tokens,
            "text": "".join(self._pieces),
            "loss_spans": self._loss_spans,
            "attachments": self._attachments,
        }

    def _attach(self, part_type: str, part: dict, n_tokens: int) -> None:
        self._write_waiting_text()
        self._attachments.append((part_type, part.get("uri"), self.chars, n_tokens))
        self._write(f"<{part_type}>", n_tokens)

    def _write_waiting_text(self) -> None:
        text = escape("".join(self._waiting_text))
        self._waiting_text.clear()
        if text and self._under_loss:
            self._loss_spans.append((self.chars, self.chars + len(text)))
        self._write(text, len(self._tokenise(text)))

    def _write(self, text: str, n_tokens: int = 1) -> None:
        self._pieces.append(text)
        self.chars += len(text)
        self._tokens += n_tokens


def _size(part: dict, field: str) -> float:
    """Return a size field of a part, or 0 if it is missing or out of range."""
    size = part.get(field) or 0
    return size if 0 < size < 2**31 else 0
