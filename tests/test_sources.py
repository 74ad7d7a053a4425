"""Tests for readers, writers and stored tables. The malformed input lines are synthetic."""

import gzip
import random
import shutil
from operator import itemgetter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, format_string, lit, nullif, when

from starsift import settings
from starsift.sources import reports, scratch
from starsift.sources.commits import AppendTable, UpsertTable
from starsift.sources.dumps import Dump, read_reviews
from tests import brute_force as brute
from tests.compare import assert_rows


def test_dump_parsing_follows_quoting_rules(spark):
    raw_to_parsed = {
        "": None,
        "plain": "plain",
        " padded ": " padded ",
        "back\\slash": "back\\slash",
        '12" single': '12" single',
        ' "late"': ' "late"',
        '"quoted"': "quoted",
        '""': None,
        r'"say \"hi\" \\ \n"': r'say "hi" \ \n',
        '"tab\tinside"': "tab\tinside",
        '"Side two" is': '"Side two" is',
        '"Side\ttwo"!': '"Side\ttwo"!',
    }
    rng, lines, expected = random.Random(0), [], []
    for row_id in map(str, range(600)):
        fields = rng.choices(list(raw_to_parsed.items()), k=rng.randint(0, 4))
        fields += [('"never\tclosed', "never\tclosed")] * (rng.random() < 0.2)
        lines.append(("\t".join([row_id, *(raw for raw, _ in fields)]),))
        values = [row_id, *(value for _, value in fields), None, None, None]
        expected.append((*values[:4], len(fields) > 3))
    dump = Dump(spark.createDataFrame(lines, ["line"]), ["a", "b", "c", "d"])
    assert_rows(dump.rows(overlong=dump.is_overlong()), expected)


def test_dump_parsing_handles_pathological_lines(spark):
    lines = ["1\t2" + "\t" * 30_000, '3\t"', '4\t"' + r"\"" * 50_000]
    dump = Dump(
        spark.createDataFrame([(line,) for line in lines], ["line"]), ["a", "b"]
    )
    assert_rows(dump.rows(), [("1", "2"), ("3", None), ("4", '"' * 50_000)])


def test_read_reviews_matches_spark_csv_reader_on_sample_dumps(
    spark, data_root, tmp_path
):
    lines = sorted(
        brute.table(str(data_root / "sf0.1"), "review_lines"), key=itemgetter("line_id")
    )
    for name, rows in brute.group_by(lines, itemgetter("file_name")).items():
        (tmp_path / name).write_text(
            "".join(row["line"] + "\n" for row in rows), "utf-8"
        )
    expected = spark.read.csv(str(tmp_path), sep="\t", header=True)
    assert_rows(read_reviews(spark, str(tmp_path)), expected.collect())


def test_quoting_can_be_disabled(spark):
    dump = Dump(spark.createDataFrame([('"1	2"	3',)], ["line"]), ["a", "b"], quote="")
    assert_rows(dump.rows(overlong=dump.is_overlong()), [('"1', '2"', True)])


def test_read_reviews_resolves_columns_by_name_in_dumps_and_parquet(spark, tmp_path):
    dump = tmp_path / "a dump"
    dump.mkdir()
    (dump / "1.tsv").write_bytes(
        "\N{BOM}star_rating\tshop\treview_id\r\n5\tÉ\tR1\r\n\r\n".encode()
    )
    (dump / "2.tsv.gz").write_bytes(gzip.compress(b"star_rating\tshop\treview_id\n1\n"))
    expected = [("5", "É", "R1"), ("1", None, None)]
    df = spark.createDataFrame(expected, ["star_rating", "shop", "review_id"])
    df.withColumn("star_rating", col("star_rating").cast("int")).write.parquet(
        f"{tmp_path}/t"
    )
    for source in (str(dump), f"{tmp_path}/t"):
        assert read_reviews(spark, source).dtypes == df.dtypes
        assert_rows(read_reviews(spark, source), expected)


def test_catalog_report_round_trips_and_filters_by_product(spark, tmp_path):
    texts = [
        "",
        " a ",
        'tab\t"quote" \\',
        "two\r\nlines\n",
        "# \N{CAMERA}",
        '"',
        "nul\0",
        "\r",
    ]
    rows = [
        (p, "positive", n, text)
        for p in ("#1", "", "a/b")
        for n, text in enumerate(texts)
    ]
    lines = spark.createDataFrame(rows, ["product_id", "polarity", "line_no", "line"])
    reports.write_catalog_report(lines, f"{tmp_path}/report")
    assert_rows(reports.read_catalog_report(spark, f"{tmp_path}/report"), rows)
    product_report = reports.read_catalog_report(spark, f"{tmp_path}/report", "a/b")
    assert [row.line for row in product_report.collect()] == texts


def test_commit_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    df = spark.range(0, 4, 1, 4)
    with pytest.raises(Exception, match="planned failure"):
        table.commit(
            df.filter(assert_true(df.id < 3, "planned failure").isNull()), "first"
        )
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.commit(df, "first") and not table.commit(df, "first")
    assert table.read().count() == spark.read.parquet(str(tmp_path)).count() == 4
    with pytest.raises(ValueError, match="label"):
        table.commit(df, "../elsewhere")


def test_compaction_preserves_latest_rows_and_upsert_history(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], max_commits=2)
    commits = {
        "z": [("a", 1), (None, 1)],
        "y": [(None, 2)],
        "x": [("b", 3)],
        "w": [("a", 4)],
    }
    for label, rows in commits.items():
        table.commit(spark.createDataFrame(rows, "key string, value int"), label)
    assert table.labels() == list(commits)
    assert_rows(table.read(), [("a", 4), (None, 2), ("b", 3)])
    assert len({file.split("/")[-2] for file in table.read().inputFiles()}) == 2
    assert_rows(table.read_before("x"), [("a", 1), (None, 2)])
    assert table.read_before("z") is None


def test_merge_matches_null_keys_and_tolerates_expired_commits(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    changes = spark.createDataFrame([("a", 1), (None, 10)], "key string, n bigint")
    table = UpsertTable(spark, f"{tmp_path}/full", ["key"])
    for label in ("first", "second"):
        table.merge(changes, label, sum_by_key)
    table.compact()

    (snapshot,) = tmp_path.glob("full/*snapshot*")
    shutil.copytree(snapshot, tmp_path / "expired" / snapshot.name)
    snapshot_only_table = UpsertTable(spark, f"{tmp_path}/expired", ["key"])
    snapshot_only_table.merge(changes, "third", sum_by_key)
    assert_rows(snapshot_only_table.read(), [("a", 3), (None, 30)])


def test_read_matching_prunes_files_for_non_contiguous_keys(spark, tmp_path, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    key = when(col("id") > 0, format_string("é%05d", "id")).alias("key")
    df = spark.range(16_000).select(key, "id")
    table = UpsertTable(spark, str(tmp_path), ["key"])
    table.commit(df, "first")
    table.compact()
    table.commit(df.filter("id = 7").withColumn("id", -col("id")), "second")

    # Corrupt the files that should be pruned, so the lookup fails if it opens any of them.
    middle_files = sorted(tmp_path.glob("commit=*snapshot*/part-*"))[1:-1]
    assert len(middle_files) == 6
    for file in middle_files:
        file.write_bytes(b"not a Parquet file")
    ids = [*range(600), *range(15_400, 16_000)]
    result_df = table.read_matching(df.filter("id < 600 OR id >= 15400"))
    assert_rows(result_df.select("id"), [(-7 if id_ == 7 else id_,) for id_ in ids])
    assert_rows(table.read_matching(df.limit(0)), [])


@pytest.mark.parametrize("wanted", [None, 0, 1])
def test_read_matching_handles_leading_key_spanning_files(
    spark, tmp_path, set_conf, wanted
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(900).select(nullif(col("id") % 3, lit(2)).alias("group"), "id")
    table = AppendTable(spark, str(tmp_path), ["group", "id"])
    table.compact(df)
    group_df = df.filter(col("group").eqNullSafe(wanted))
    assert_rows(table.read_matching(group_df), group_df.collect())


def test_rolling_scratch_table_deletes_previous_version(spark):
    scratch_table = scratch.RollingScratchTable()
    first_version = scratch_table.replace(spark.range(3))
    file = Path(urlparse(first_version.inputFiles()[0]).path)
    assert file.exists()
    assert_rows(scratch_table.replace(first_version.filter("id > 0")), [(1,), (2,)])
    assert not file.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, tmp_path):
    def stub_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
        )

    yarn_conf = {"spark.master": "yarn"}
    path = scratch.scratch_path(
        stub_session({**yarn_conf, "spark.checkpoint.dir": str(tmp_path)})
    )
    assert path.startswith(f"{tmp_path}/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(stub_session(yarn_conf))


def test_backfill_triggers_compaction_but_small_commit_does_not(
    spark, tmp_path, set_limit
):
    set_limit(settings.BACKFILL_BYTES, 10_000)
    table = UpsertTable(spark, str(tmp_path), ["id"])

    def commit_and_count_live(label: str, n_rows: int) -> int:
        table.commit(
            spark.range(n_rows, numPartitions=2).selectExpr("id", f"'{label}' tag"),
            label,
        )
        return table.n_live_commits()

    sizes = {
        "first": 10,
        "second": 20,
        "backfill": 50_000,
        "change": 5_000,
        "again": 60_000,
    }
    assert [commit_and_count_live(*commit) for commit in sizes.items()] == [
        1,
        2,
        1,
        2,
        1,
    ]
    assert table.labels() == list(sizes)
    result_df = table.read_before("again", matching=spark.range(4_999, 5_001))
    assert_rows(result_df, [(4_999, "change"), (5_000, "backfill")])


def test_small_commits_are_merged_without_rewriting_large_snapshot(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "2")
    table = UpsertTable(spark, str(tmp_path), ["id"], max_commits=3)
    table.commit(spark.range(20_000).selectExpr("id", "-1 AS version"), "backfill")
    table.compact()
    for version in range(7):
        changes = spark.range(version, 9, 1, 1).withColumn("version", lit(version))
        table.commit(changes, f"v{version}")
        assert table.n_live_commits() <= 3
    assert (
        len(list(tmp_path.glob("*snapshot*")))
        == 1
        < len(list(tmp_path.glob("*merged*")))
    )
    assert table.labels() == ["backfill", *(f"v{version}" for version in range(7))]
    assert table.read().count() == 20_000
    keys_df = spark.range(10)
    assert_rows(
        table.read_matching(keys_df), enumerate([0, 1, 2, 3, 4, 5, 6, 6, 6, -1])
    )
    assert_rows(
        table.read_before("v4", keys_df), enumerate([0, 1, 2, 3, 3, 3, 3, 3, 3, -1])
    )
