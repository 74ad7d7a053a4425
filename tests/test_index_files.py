"""Tests for writing long index file lines in chunks. All photo data is synthetic."""

import hashlib
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, regexp_count

from starsift import settings
from starsift.jobs.photos import build_tag_index
from starsift.plans.tag_index import index_lines
from starsift.queries import inputs, tags, tags_sql
from starsift.sources import files
from tests.compare import assert_matches_sql

# Writes a 606 MB line (one tag with 1,500,000 owners of 400 characters each) from a 512 MB JVM.
HUGE_LINE_SCRIPT = """
import sys
from pyspark.sql import SparkSession
from starsift.plans.tag_index import index_lines
from starsift.sources.index_files import write_tag_index

limits = {"spark.driver.memory": "512m", "spark.sql.shuffle.partitions": "16"}
limits |= {"spark.sql.files.maxPartitionBytes": "4m", "spark.ui.enabled": "false"}
limits |= {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
spark = SparkSession.builder.master("local[2]").config(map=limits).getOrCreate()
columns = "'sea' AS tag", "lpad(string(id), 400, '0') AS owner", "1L AS n_uses"
write_tag_index(index_lines(spark.range(0, 1_500_000, 1, 16).selectExpr(*columns)), sys.argv[1])
"""


def _read_part_files(folder: Path) -> list[bytes]:
    return [file.read_bytes() for file in sorted(folder.glob("part-*"))]


@pytest.mark.parametrize(("partitions", "piece_size"), [(1, 1), (3, 7), (200, 12)])
def test_chunked_write_matches_unchunked_write(
    spark, odd_dir, tmp_path, set_limit, set_conf, partitions, piece_size
):
    source = inputs.stage_text_files(spark, odd_dir, "photo_lines")
    build_tag_index(spark, source, f"{tmp_path}/whole", partitions)
    set_limit(settings.IN_MEMORY_ROWS, piece_size)
    set_limit(settings.HOT_KEY_ROWS, 20)
    set_conf("spark.sql.files.maxRecordsPerFile", "100")
    index_df = build_tag_index(
        spark, source, f"file://{tmp_path}/in pieces", partitions
    )
    assert _read_part_files(tmp_path / "in pieces") == _read_part_files(
        tmp_path / "whole"
    )
    assert_matches_sql(index_df, tags_sql.TAG_OWNER_INDEX, odd_dir)


def test_owners_per_chunk_do_not_exceed_limit(spark, odd_dir, tight_limits):
    lines = index_lines(tags.tag_owner_counts(spark, odd_dir))
    n_owners = regexp_count("text", lit(r"=\d+,( |$)"))
    chunk_sizes = [
        row[0] for row in lines.pieces.filter("tag = 'sea'").select(n_owners).collect()
    ]
    assert lines.has_long_lines and len(chunk_sizes) > 8 and max(chunk_sizes) == 12


def test_lines_are_complete_when_append_is_unsupported(
    spark, odd_dir, tight_limits, monkeypatch, caplog
):
    monkeypatch.setattr(files, "append_to_parts", lambda *args: False)
    assert_matches_sql(
        tags.tag_owner_index(spark, odd_dir), tags_sql.TAG_OWNER_INDEX, odd_dir
    )
    assert "without a line feed" in caplog.text


def test_writes_line_larger_than_jvm_heap(tmp_path):
    command = [sys.executable, "-c", HUGE_LINE_SCRIPT, f"{tmp_path}/index"]
    subprocess.run(command, check=True, timeout=600, cwd=Path(__file__).parents[1])
    expected_hash = hashlib.sha256(b"sea\t")
    actual_hash = hashlib.sha256()
    for owner in range(1_500_000):
        expected_hash.update(
            b"%0400d=1,%s" % (owner, b" " if owner < 1_499_999 else b"\n")
        )
    for part in tmp_path.glob("index/part-*"):
        with part.open("rb") as file:
            while chunk := file.read(1 << 20):
                actual_hash.update(chunk)
    assert actual_hash.digest() == expected_hash.digest()
