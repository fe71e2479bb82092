import hashlib

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from synweave.llm.chat import (
    PART_SCHEMA,
    AttachmentTokenCosts,
    SegmentWriter,
    compute_conversation_digests,
    format_conversations,
    parse_turns,
    text_to_parts,
    unescape,
)
from synweave.llm.inputs import SPLIT_PATTERN, read_ranks
from tests.support import collect_sorted_rows

# All turns here are synthetic test data, including those that imitate control strings.
TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
FRAGMENTS = (
    r"<s> </s> [INST] [/INST] [REPLY] [TEXT] [/ROLE] <image> [ < \ / INST] s> é".split()
)
adversarial_text = st.lists(st.sampled_from([*FRAGMENTS, "\n"])).map("".join)
roles = st.sampled_from(["system", "user", "assistant"]) | adversarial_text


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(roles, st.lists(adversarial_text, max_size=3)), max_size=4))
def test_arbitrary_turns_round_trip(turns):
    writer = SegmentWriter(str.split, AttachmentTokenCosts())
    for role, texts in turns:
        writer.write_turn(role, [{"type": "text", "text": text} for text in texts])
    text, spans = (writer.record()[name] for name in ("text", "loss_spans"))

    assert parse_turns(text) == [(role, "".join(texts)) for role, texts in turns]
    assert "<image>" not in text and text.count("<s>") == 1
    replies = "".join("".join(texts) for role, texts in turns if role == "assistant")
    assert "".join(unescape(text[start:stop]) for start, stop in spans) == replies


def test_attachments_become_ordered_placeholders(frame):
    question = [
        {"type": "text", "text": "See"},
        {"type": "image", "uri": "kite.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "wind.wav", "seconds": 2.01},
        None,
        {"type": "document", "uri": "plan.pdf", "pages": 2},
    ]
    reply = [
        {"type": "text", "text": "A"},
        {"type": "image", "width": -5},
        {"type": "audio", "seconds": float("nan")},
        {"type": "video", "uri": "sky.mp4"},
        {"text": "B"},
    ]
    schema = f"conv_id BIGINT, turn BIGINT, role STRING, parts ARRAY<{PART_SCHEMA}>"
    turns = [(1, 1, "assistant", reply), (1, 0, "user", question), (1, 2, "user", None)]
    (segment,) = format_conversations(frame(turns, schema)).collect()

    assert segment.text == (
        "<s>[INST]See<image><audio><document>[/INST][REPLY]A<image><audio><file>B</s>[INST][/INST]"
    )
    assert [(part.type, part.uri, part.n_tokens) for part in segment.attachments] == [
        ("image", "kite.png", 6),
        ("audio", "wind.wav", 51),
        ("document", "plan.pdf", 1152),
        ("image", None, 1024),
        ("audio", None, 750),
        ("file", "sky.mp4", 1),
    ]
    assert all(
        segment.text.startswith(f"<{part.type}>", part.start)
        for part in segment.attachments
    )
    assert [segment.text[start:stop] for start, stop in segment.loss_spans] == [
        "A",
        "B",
    ]
    control_tokens, text_tokens = 7, 3
    attachment_tokens = sum(part.n_tokens for part in segment.attachments)
    assert segment.n_tokens == control_tokens + text_tokens + attachment_tokens


def test_edge_case_and_long_conversations_round_trip(frame):
    conversations = {
        None: [(0, "user", "no id")],
        1: [
            (-1, None, None),
            (0, "tool", ""),
            *[(1, "assistant", "a")] * 2,
            (None, "user", "z"),
        ],
        2: [
            (0, "assistant", "a"),
            (0, "assistant", "b</s>"),
            (0, "user", "😀" * 100_000),
        ],
        3: [(n, ("user", "assistant")[n % 2], f"turn {n} [INST]") for n in range(500)],
    }
    rows = [
        (conv_id, *turn, "x")
        for conv_id, turns in conversations.items()
        for turn in turns
    ]
    turns = frame(rows[::-1], f"{TURNS_SCHEMA}, block STRING").withColumn(
        "parts", text_to_parts("text")
    )
    segments = format_conversations(turns, block_turns=64, segment_chars=500)

    def build_expected_row(conv_id, turns):
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        replies = "".join(text for _, role, text in turns if role == "assistant")
        return conv_id, len(turns), sha256(transcript), len(replies), sha256(replies)

    actual = collect_sorted_rows(compute_conversation_digests(segments))
    assert actual == collect_sorted_rows(
        compute_conversation_digests(format_conversations(turns, block_turns=10**9))
    )
    assert [row[:5] for row in actual] == [
        build_expected_row(*item) for item in conversations.items()
    ]
    assert max(len(row.text) for row in segments.filter("conv_id = 3").collect()) < 550


def test_long_whitespace_runs_are_tokenized_as_ordinary_text(frame):
    texts = ["a" + " " * 30_000 + "b\n" + "\t " * 6000, " " * 1_100_000 + "x"]
    turns = frame([(n, 0, "user", text) for n, text in enumerate(texts)], TURNS_SCHEMA)
    segments = format_conversations(turns.withColumn("parts", text_to_parts("text")))
    shorter, longer = sorted(compute_conversation_digests(segments).collect())
    ranks = read_ranks()
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assert shorter.n_tokens == 3 + len(encoding.encode_ordinary(texts[0]))
    assert longer.turns_sha256 == sha256(f"user\n{texts[1]}\n")


def test_empty_input(frame):
    turns = frame([], TURNS_SCHEMA).withColumn("parts", text_to_parts("text"))
    assert compute_conversation_digests(format_conversations(turns)).collect() == []
