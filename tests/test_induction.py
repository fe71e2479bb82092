import pytest

from synweave import (
    InductionSettings,
)
from synweave.operators.senses import to_inventory, build_ego_graphs, induce_senses
from synweave.queries.edge_files_sql import EDGE_FILE_INGEST
from tests import brute_force
from tests.graphs import BOW_TIE_EDGES, make_symmetric_edges
from tests.support import collect_sorted_rows, run_sql, read_table_rows

FAST_SETTINGS = InductionSettings(global_steps=3)
BANK_SYNSETS = [(0, 3, ("bank", "loan", "money")), (1, 3, ("bank", "river", "shore"))]


def read_ingested_edges(data_dir):
    return [row[1:] for row in collect_sorted_rows(run_sql(EDGE_FILE_INGEST, data_dir))]


def read_stored_edges(data_dir):
    return brute_force.filter_valid_rows(read_table_rows(data_dir, "word_edges"))


def format_synset_lines(synsets):
    return [
        f"{synset_id}\t{size}\t{', '.join(words)}" for synset_id, size, words in synsets
    ]


@pytest.fixture
def edge_file(tmp_path):
    # The header serves as a synthetic malformed line.
    lines = [
        "word\tsynonym\tweight",
        *("\t".join(map(str, edge)) for edge in BOW_TIE_EDGES),
    ]
    path = tmp_path / "edges.tsv"
    path.write_text("\n".join(lines))
    return str(path)


def test_isolated_neighbours_share_a_sense_unless_split(frame):
    star_edges = make_symmetric_edges(("hub", "a"), ("hub", "b"), ("hub", "c"))
    ego_graphs = build_ego_graphs(frame(star_edges, "word_edges"))

    def get_hub_senses(settings):
        inventory_df = to_inventory(induce_senses(ego_graphs, settings))
        return [
            sense_no
            for word, _, sense_no, _ in collect_sorted_rows(inventory_df)
            if word == "hub"
        ]

    assert get_hub_senses(InductionSettings()) == [0, 0, 0]
    assert get_hub_senses(InductionSettings(split_unattached=True)) == [0, 1, 2]


@pytest.mark.parametrize(
    "options",
    [
        {"local_weighting": "top"},
        {"global_weighting": "LOG"},
        {"global_mode": "random"},
        {"repeats": "min"},
        {"local_steps": -1},
        {"global_steps": 2.5},
    ],
)
def test_invalid_settings_are_rejected(options):
    with pytest.raises(ValueError):
        InductionSettings(**options)
