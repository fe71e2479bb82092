"""A small random lexicon with many edge cases.

All data is synthetic, including the malformed lines and unusual spellings. One hub word accounts
for a third of the rows, ties and negative weights are common, and any nullable field may
be null.
"""

import random
from datetime import UTC, datetime, timedelta

HUB = "hub"
EDGE_CASE_WORDS = [
    "",
    "null",
    'say "hi"',
    "back\\slash",
    "#tag",
    "a,b",
    "Ёж",
    "ёж",
    " ёж ",
    "café",
    "Café",
    "～",
    "\U0001f600",
]
WORDS = EDGE_CASE_WORDS + [f"w{i}" for i in range(22)]
NODES = [-1001, -1, 0, 999] + [
    (2**40 + word) * 1000 + n for word in range(23) for n in (0, 1)
]

WEIGHTS = [1.0] * 6 + [2.0, 2.0, 3.0, 0.1, 0.2, 0.3, 0.0, -0.5, -1.0, -3.0]
INVALID_WEIGHTS = [None, float("nan"), float("inf"), float("-inf")]
VALID_WEIGHT_STRINGS = ["4.", "+.5", "25E-1", " 2 ", "-0", "1\t", "1\textra"]
MALFORMED_WEIGHTS = ["", "1,5", "2d", "NaN", "inf", "1e999", ".", "0x10", "٣", "1 "]

START_TIME = datetime(2025, 3, 1, 22, tzinfo=UTC)


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    def sample_word():
        return HUB if rng.random() < 1 / 3 else rng.choice(WORDS)

    def sample_nearby(values, value):
        """Pick a value, usually close to ``value``, so that communities and triangles form."""
        if value not in values or rng.random() < 0.15:
            return rng.choice(values)
        return values[(values.index(value) + rng.randint(-2, 2)) % len(values)]

    def sample_word_pair():
        first = sample_word()
        return tuple(rng.sample([first, sample_nearby(WORDS, first)], 2))

    def sample_weight():
        return rng.choice(INVALID_WEIGHTS if rng.random() < 0.06 else WEIGHTS)

    def sample_timestamp():
        """Pick a timestamp around midnight UTC, on the hour or one microsecond after."""
        offset = timedelta(days=rng.randint(0, 2), hours=rng.randint(0, 3))
        return START_TIME + offset + timedelta(microseconds=rng.choice([0, 0, 1]))

    def add_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 8)

    def make_line():
        p = rng.random()
        if p < 0.04:
            return rng.choice(["", sample_word(), "\t".join(sample_word_pair())])
        weights = (
            MALFORMED_WEIGHTS
            if p < 0.14
            else VALID_WEIGHT_STRINGS if p < 0.3 else WEIGHTS
        )
        return "\t".join([*sample_word_pair(), str(rng.choice(weights))])

    def make_change(change_id, src, dst):
        op = rng.choice(["upsert"] * 6 + ["delete"] * 5 + ["UPSERT", None])
        logged_at = START_TIME + timedelta(minutes=rng.randint(0, 9999))
        return (
            change_id,
            maybe_null(sample_timestamp()),
            logged_at,
            op,
            maybe_null(src),
            maybe_null(dst),
            sample_weight(),
        )

    def make_context_row():
        word, neighbour = sample_word_pair()
        sense_no = rng.choice(
            [-1, 0, 1, 5, 999, 1000, 1001] if word == HUB else [0, 0, 2]
        )
        return (
            maybe_null(word),
            maybe_null(sense_no),
            maybe_null(neighbour),
            sample_weight(),
        )

    def make_usage(usage_id):
        word = sample_word()
        tokens = [
            maybe_null(sample_nearby(WORDS, word)) for _ in range(rng.randint(0, 9))
        ]
        tag = rng.choice([None, 0, 2])
        fold = rng.choice(["train", "test"])
        return (
            usage_id,
            maybe_null(sample_timestamp()),
            maybe_null(word),
            maybe_null(tokens),
            tag,
            fold,
        )

    def make_link():
        first = NODES[0] if rng.random() < 1 / 3 else rng.choice(NODES)
        u, v = rng.sample([first, sample_nearby(NODES, first)], 2)
        return u, maybe_null(v), sample_weight()

    def make_synset(synset_id):
        anchor = rng.choice(WORDS)
        words = [sample_nearby(WORDS, anchor) for _ in range(rng.randint(0, 5))] + [
            HUB
        ] * rng.randint(0, 1)
        joined_words = ", ".join(words) + rng.choice(["", "", ", "])
        return (
            synset_id,
            rng.choice([1, 1, 1, 2, 2, 2, 3]),
            maybe_null(len(words)),
            maybe_null(joined_words),
        )

    def make_judged_pair(pair_id):
        is_synonym = rng.choice([True, False, None])
        fold = rng.choice(["train", "test"])
        return pair_id, *map(maybe_null, sample_word_pair()), is_synonym, fold

    changed_pairs = [sample_word_pair() for _ in range(30)]
    directed_chain = [(5_000 + n, 5_001 + n, 1.0) for n in range(13)] + [
        (5_013, NODES[9], 1.0)
    ]
    dead_end_chain = [(7_000 + n, 7_001 + n, 1.0) for n in range(4)]
    special_contexts = [
        ("blank", 0, "w1", 0.0),
        ("w1", 0, "blank", 1.0),
        ("w1", 0, "senseless", 1.0),
        ("plus", 0, "minus", 1.0),
        ("minus", 0, "minus", -2.0),
    ]
    return {
        "edge_lines": [
            (3 * n, rng.choice(["007", "a b+c/д", ""]), make_line()) for n in range(300)
        ],
        "word_edges": add_duplicates(
            [
                (*map(maybe_null, sample_word_pair()), sample_weight())
                for _ in range(260)
            ]
        )
        + [
            ("w1", "only a target", 1.0),
            ("only a loop", "only a loop", 1.0),
            ("alone", None, 1.0),
        ],
        "edge_changes": add_duplicates(
            [
                make_change(n, *rng.sample(rng.choice(changed_pairs), 2))
                for n in range(220)
            ]
        ),
        "vocabulary": list(zip([-2, -1, 0, *range(2**40, 2**40 + 20)], [HUB, *WORDS])),
        "sense_contexts": add_duplicates([make_context_row() for _ in range(300)])
        + special_contexts,
        "word_usages": add_duplicates([make_usage(n) for n in range(150)]),
        "sense_links": add_duplicates([make_link() for _ in range(200)])
        + directed_chain
        + dead_end_chain,
        "start_classes": [
            (node, rng.choice([node, node, None, NODES[4], NODES[4], NODES[30]]))
            for node in NODES[:-3] + list(range(9_000, 9_170))
        ],
        "thesaurus": [make_synset(n) for n in range(120)],
        "judged_pairs": [make_judged_pair(n) for n in range(150)],
    }
