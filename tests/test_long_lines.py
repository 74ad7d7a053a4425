"""Tests for reading index files in sections. All lines are synthetic; some are deliberately malformed."""

import gzip

import pytest

from starsift import cli
from starsift.jobs.incremental import TagIndexStore
from starsift.plans.tag_index import parse_index_lines
from starsift.sources.lines import read_lines
from starsift.sources.long_lines import read_in_sections
from tests import odd_tables
from tests.compare import assert_rows

ENTRIES = " ".join(f"öwner {number}={number % 7}," for number in range(400))
LONG_LINES = [f"sea\t{ENTRIES}", f"\t a, b \t{ENTRIES} \t", f"cut\t{ENTRIES[:-3]}"]
MALFORMED_LINES = [ENTRIES, f"tab\t{ENTRIES}\t{ENTRIES}", f"{ENTRIES}\tlate=1,"]


@pytest.fixture
def folder(tmp_path, set_conf) -> str:
    """Write LF, CRLF and CR files, and set the split size well below the length of their long lines."""
    set_conf("spark.sql.files.maxPartitionBytes", "1777")
    lines = [*LONG_LINES, *odd_tables.INDEX_LINES, *MALFORMED_LINES, "", *LONG_LINES]
    (tmp_path / "unix").write_bytes("\n".join([*lines, ""]).encode())
    (tmp_path / "unended").write_bytes("\r\n".join(lines[::-1]).encode())
    (tmp_path / "packed.gz").write_bytes(
        gzip.compress("\r".join(["", *lines]).encode())
    )
    (tmp_path / "empty").touch()
    return str(tmp_path)


def test_lines_below_section_size_are_unchanged(spark, folder):
    assert_rows(read_in_sections(spark, folder, 3), read_lines(spark, folder).collect())


def test_sections_have_bounded_size_and_preserve_entries(spark, folder):
    sections_df = read_in_sections(spark, folder, chunk_entries=4, section_bytes=200)
    assert max(len(row.line.encode()) for row in sections_df.collect()) < 300
    parsed_df = parse_index_lines(sections_df)
    expected_df = parse_index_lines(read_lines(spark, folder))
    assert_rows(
        parsed_df.filter("tag IS NOT NULL"),
        expected_df.filter("length(tag) <= 200").collect(),
    )
    # Each non-empty file has one line that is rejected because its tag exceeds the section size.
    assert (
        parsed_df.filter("tag IS NULL AND endswith(rejected, 'late=1,')").count() == 3
    )


def test_imports_and_compares_index_with_long_line(spark, tmp_path):
    owners = [f"owner{number}" for number in range(5_000)]
    source = tmp_path / "index"
    source.write_text(
        "sea\t" + " ".join(f"{owner}=2," for owner in owners) + "\nno tab\n"
    )
    store_path = f"{tmp_path}/store"
    comparison_path = f"{tmp_path}/compared"
    cli.main(
        [
            "import-tag-index",
            str(source),
            store_path,
            "--delivery",
            "old",
            "--long-lines",
        ]
    )
    index = TagIndexStore(spark, store_path)
    assert_rows(index.table.read(), [("sea", owner, 2) for owner in owners])
    assert_rows(index.rejected.read(), [(None, "no tab")])

    options = ["--index", str(source), "--from-index", "--long-lines"]
    cli.main(["compare-tag-indexes", str(source), comparison_path, *options])
    assert_rows(
        spark.read.parquet(f"{comparison_path}/summary"),
        [("same", 5_000, 1, 10_000, 10_000)],
    )
