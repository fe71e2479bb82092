"""Tests for streaming jobs under crashes, replayed input and late-arriving data."""

import random

import pytest
from synweave.sources.tables import SCHEMAS, read_table
from synweave.streaming.graph import EdgeTotals
from synweave.streaming.monitors import DailyDegrees, MissingReverseAlerts
from tests.graphs import make_edge_change
from tests.support import collect_sorted_rows, write_rows


def make_job_factory(job_class):
    return lambda spark, job_dir, _: job_class(spark, job_dir)


def write_input_batch(input_dir, batch_id, table_name, rows):
    if table_name == "edge_lines":
        input_dir.mkdir(exist_ok=True)
        (input_dir / f"{batch_id}.tsv").write_text(
            "".join(f"{row[2]}\n" for row in rows), "utf-8"
        )
    else:
        write_rows(input_dir / f"{batch_id}.parquet", SCHEMAS[table_name], rows)


def run_batches(job, input_dir, *batches):
    """Run the job on batches of edge changes and return its result after each batch."""
    results = []
    for batch_id, batch in enumerate(batches):
        write_input_batch(input_dir, batch_id, "edge_changes", batch)
        job.catch_up(str(input_dir))
        results.append(collect_sorted_rows(job.result()))
    return results


def test_alert_is_retracted_when_reverse_edge_arrives(spark, tmp_path):
    initial_changes = [
        make_edge_change(1, "a", "b", 1.0),
        make_edge_change(2, "c", "d", 1.0),
        make_edge_change(3, "e", "e"),
    ]
    reverse_changes = [
        make_edge_change(4, "b", "a", 9.0, hours=-1),
        make_edge_change(5, "d", "c", 1.0, hours=1.001),
    ]
    job = MissingReverseAlerts(spark, str(tmp_path / "job"))
    results = run_batches(
        job, tmp_path / "inbox", initial_changes, reverse_changes, initial_changes
    )
    assert [[alert[0] for alert in alerts] for alerts in results] == [
        [1, 2],
        [2, 5],
        [2, 5],
    ]


def test_late_change_updates_degrees_from_its_event_date_onward(spark, tmp_path):
    on_time_changes = [
        make_edge_change(2, "a", "b", 1.0, hours=24),
        make_edge_change(3, "a", "c", hours=48),
    ]
    late_changes = [make_edge_change(1, "a", "c", 1.0)]
    job = DailyDegrees(spark, str(tmp_path / "job"))
    results = run_batches(job, tmp_path / "inbox", on_time_changes, late_changes)
    degrees = [
        [(day.day, degree) for _, day, _, degree in result] for result in results
    ]
    assert degrees == [[(2, 1), (3, 1)], [(1, 1), (2, 2), (3, 1)]]


def test_malformed_streamed_lines_are_quarantined(spark, tmp_path):
    # The second line is corrupted on purpose.
    write_input_batch(
        tmp_path / "inbox", 0, "edge_lines", [(0, "", "a\tb\t2"), (1, "", "a\tb")]
    )
    job = EdgeTotals(spark, str(tmp_path / "job"))
    job.catch_up(str(tmp_path / "inbox"))
    assert collect_sorted_rows(job.quarantine.load_all()) == [("a\tb", "too_short")]
