"""Tests for header detection and malformed headers in dumps. All test data is synthetic."""

import bz2
import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starsift import settings
from starsift.jobs import dumps as jobs
from starsift.queries import dumps as queries
from starsift.queries import dumps_sql
from starsift.sources.dumps import (
    DUMP_COLUMNS,
    Dump,
    LayoutError,
    read_dumps_by_name,
    read_reviews,
)
from starsift.sources.lines import read_lines
from starsift.sources.openings import read_first_lines
from tests import odd_tables
from tests.compare import assert_matches_sql, assert_rows
from tests.spark_jobs import count_jobs

ABC_COLUMNS = ["a", "b", "c"]
HEADER = "\t".join(DUMP_COLUMNS)
RECORD = "R1\t7\tP\t5\t0\tY\tGood. Loud.\t2014-01-01"


@pytest.fixture(params=[32, 0], ids=["peeked", "in_tasks"])
def both_routes(request, set_limit):
    set_limit(settings.MAX_PEEKED_FILES, request.param)


def _write_files(folder: Path, *texts: str) -> str:
    folder.mkdir(exist_ok=True)
    for number, text in enumerate(texts, start=1):
        (folder / f"{number}.tsv").write_text(text)
    return str(folder)


def _first_lines_by_file(spark, folder: Path) -> list[tuple[str, str]]:
    first_lines = read_first_lines(read_lines(spark, str(folder)), str(folder))
    return [
        (first_line.file.rsplit("/", 1)[1], first_line.line)
        for first_line in first_lines
    ]


@pytest.mark.parametrize("columns", [None, ABC_COLUMNS], ids=["from_header", "given"])
def test_mid_file_lines_resembling_the_header_are_read_as_data(
    spark, tmp_path, columns
):
    source = _write_files(
        tmp_path, "a\tb\tc\n1\t2\t3\na\tb\tc\t\na\tb\nc\tb\ta\n\na\tb\tc\n4\t5\t6\n"
    )
    expected = ["123", "abc", ("a", "b", None), "cba", "456"]
    assert_rows(Dump.open(spark, source, columns).rows(), expected)


@pytest.mark.parametrize("columns", [None, ABC_COLUMNS], ids=["from_header", "given"])
@pytest.mark.parametrize(
    "header",
    [
        "b\ta\tc",
        "new\ta\tb\tc",
        "a\tc",
        "new\ta\tb\tc\tlast",
        "\ta\tb\tc",
        "a\tx\tc",
        '"C"\t"A"',
    ],
)
def test_rejects_file_with_mismatched_header(spark, tmp_path, header, columns):
    source = _write_files(
        tmp_path / "in", "a\tb\tc\n1\t2\t3\n", f"\n{header}\n2\t1\t3\n"
    )
    with pytest.raises(LayoutError, match="order of their columns") as exc_info:
        jobs.load_dump(spark, source, f"{tmp_path}/out", columns)
    assert exc_info.value.file.endswith("/2.tsv") and not (tmp_path / "out").exists()


def test_aligns_different_schemas_by_column_name(spark, tmp_path, both_routes):
    texts = ["a\tb\n1\t2\nc\ta\n", "\nc\ta\n3\t4\nc\ta\n", "a\tb\n5\n", ""]
    source = _write_files(tmp_path / "é 100%", *texts)
    table = jobs.load_dump(spark, source, f"{tmp_path}/out", align=True)
    assert table.columns == ABC_COLUMNS
    assert_rows(
        table, [("1", "2", None), ("c", "a", None), ("4", None, "3"), ("5", None, None)]
    )

    (partitioned_dir := tmp_path / "parted").mkdir()
    _write_files(partitioned_dir / "file_name=x", "a\tb\n", "1\t2\n")
    _write_files(partitioned_dir / "file_name=y", "b\ta\n", "3\t4\n")
    assert_rows(read_dumps_by_name(spark, str(partitioned_dir)), ["12", "43"])
    assert read_dumps_by_name(spark, str(partitioned_dir)).rdd.getNumPartitions() <= 4


def test_explicit_columns_allow_missing_or_ragged_headers(spark, tmp_path):
    source = _write_files(
        tmp_path, "1\ta\t3\n", "a\tb\n4\n", "a\tb\tc\t\tmore\n", "", "\n\n"
    )
    expected = ["1a3", ("a", "b", None), ("4", None, None), "abc"]
    assert_rows(Dump.open(spark, source, ABC_COLUMNS).rows(), expected)


@pytest.mark.parametrize("texts", [[], [""], ["", "\r\n\n"]])
def test_empty_input_requires_explicit_columns(spark, tmp_path, both_routes, texts):
    source = _write_files(tmp_path, *texts)
    assert_rows(Dump.open(spark, source, ABC_COLUMNS).rows(), [])
    with pytest.raises(ValueError, match="no header"):
        Dump.open(spark, source)


def test_unusual_column_names_match_spark_csv_reader(spark, tmp_path):
    source = _write_files(
        tmp_path, '"a b"\tx.y\t\tline\tLINE\t_fields\t\n1\t2\t3\t4\t5\t6\t7\n'
    )
    expected = spark.read.csv(source, sep="\t", header=True)
    assert read_reviews(spark, source).columns == expected.columns
    assert_rows(read_reviews(spark, source), expected.collect())


def test_both_read_paths_return_the_same_first_lines(spark, tmp_path, both_routes):
    contents = {
        "1 bom": "\N{BOM}é\tb\r\nnext".encode(),
        "2": b"\r\n\n\rlate\rnext",
        "3": b"no line feed",
        "4": b"",
        "5": b" \nonly empty lines are skipped",
        "_hidden": b"not an input",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    expected = [("1%20bom", "é\tb"), ("2", "late"), ("3", "no line feed"), ("5", " ")]
    assert _first_lines_by_file(spark, tmp_path) == expected


def test_first_lines_handle_compression_long_lines_and_leading_blank_lines(
    spark, tmp_path
):
    (tmp_path / "1.gz").write_bytes(gzip.compress(b"\none\nnext\n"))
    (tmp_path / "2.bz2").write_bytes(bz2.compress(b"two\nnext\n"))
    (tmp_path / "3").write_text("é" * 50_000 + "\nnext\n")
    (tmp_path / "4").write_text("\n" * 50_000 + "four\nnext\n")
    assert [line for _, line in _first_lines_by_file(spark, tmp_path)] == [
        "one",
        "two",
        "é" * 50_000,
        "four",
    ]


def test_header_detection_reads_only_the_start_of_a_file(spark, tmp_path):
    compressed = gzip.compress(
        b"a\tb\n" + b"".join(b"%d\tx\n" % n for n in range(2_000_000)), 1
    )
    # Truncate the file so that a full scan fails.
    (tmp_path / "cut.gz").write_bytes(compressed[:-1_000])
    dump = Dump.open(spark, str(tmp_path))
    assert dump.columns == ["a", "b"]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        dump.rows().count()


def test_first_line_of_a_later_split_is_not_a_header(
    spark, tmp_path, set_conf, both_routes
):
    set_conf("spark.sql.files.maxPartitionBytes", "600")
    df = Dump.open(
        spark, _write_files(tmp_path, "a\tb\tc\n" + "c\tb\ta\n" * 500), ABC_COLUMNS
    ).rows()
    assert df.rdd.getNumPartitions() > 4
    assert_rows(df, ["cba"] * 500)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "600"


def test_skips_header_validation_for_later_part_files(spark, tmp_path, both_routes):
    _write_files(tmp_path / "file_name=x", "\n", "a\tb\tc\n", "c\tb\ta\n")
    assert_rows(Dump.open(spark, str(tmp_path)).rows(), ["cba"])


def test_validates_and_loads_a_few_uncompressed_files_in_one_job(spark, tmp_path):
    source = _write_files(tmp_path / "in", "a\tb\n1\t2\n", "a\tb\n3\t4\n")
    assert (
        count_jobs(spark, lambda: jobs.load_dump(spark, source, f"{tmp_path}/out")) == 1
    )


def test_profiling_counts_and_quarantines_header_with_extra_fields(spark, tmp_path):
    header = "x.y\t`\toverlong"
    source = _write_files(
        tmp_path / "in", f"{header}\n1\t2.5\tz\n{header}\t\n2\n3\t4\tlo\tng\n"
    )
    profile = jobs.profile_dump(spark, source, f"{tmp_path}/out")
    expected = [
        ("x.y", 1, "bigint", 0),
        ("`", 2, "double", 1),
        ("overlong", 3, "string", 1),
    ]
    assert_rows(profile, [(*column, 2, 2, 3) for column in expected])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/table"), [(1, 2.5, "z"), (2, None, None)]
    )
    assert_rows(
        read_lines(spark, f"{tmp_path}/out/skipped"),
        [(f"{header}\t",), ("3\t4\tlo\tng",)],
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.load_review_dump,
        queries.profile_review_dump,
        queries.review_dump_batch_run,
    ],
)
def test_queries_order_lines_by_id_regardless_of_storage_order(spark, tmp_path, query):
    lines = [HEADER, RECORD, f"{HEADER}\t", RECORD, "\t".join(reversed(DUMP_COLUMNS))]
    tables = odd_tables.build()
    del tables["review_lines"]
    data_dir = odd_tables.write(tmp_path, tables)
    (table_dir := tmp_path / "review_lines.parquet").mkdir()
    for line_id, line in enumerate(lines):
        row = odd_tables.to_arrow("review_lines", [(line_id, "dump.tsv", line)])
        pq.write_table(row, table_dir / f"{9 - line_id}.parquet")
    assert_matches_sql(
        query(spark, data_dir), getattr(dumps_sql, query.__name__.upper()), data_dir
    )
