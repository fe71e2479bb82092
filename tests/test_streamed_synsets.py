import pytest
from synweave.sources.streamed_synsets import write_synset_members
from tests.support import read_part_file_lines, collect_sorted_rows


def test_writes_synset_with_ten_million_members(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.codegen.wholeStage": "true",
            "spark.sql.codegen.factoryMode": "FALLBACK",
        }
    )
    size = 10_000_000
    members = spark.range(size).selectExpr(
        f"id DIV {size} AS synset_id", f"{size} AS size"
    )
    members = members.selectExpr("*", "'w' AS word")
    line_lengths = write_synset_members(members, str(tmp_path / "out"), order=[])
    (line,) = read_part_file_lines(tmp_path / "out")
    assert collect_sorted_rows(line_lengths) == [(0, size, len(line) + 1)]
    assert (line[:14], line.count("w, "), line[-4:]) == (
        f"0\t{size}\tw, ",
        size - 1,
        "w, w",
    )
