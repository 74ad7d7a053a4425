"""Test WARC parsing and revisit resolution. Records are synthetic, and some are deliberately malformed."""

import gzip
import random

import pytest
from pyspark.sql.functions import col, lit, when

from starsift import settings
from starsift.llm.cli import main
from starsift.llm.warc import canonicalize_url, parse_records, resolve_revisits
from starsift.llm.warc_files import read_records
from tests.compare import assert_rows

NOT_MODIFIED_PROFILE = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def _make_record(
    record_type, record_id, url, seconds, status, headers, payload=b"", extra=()
) -> bytes:
    block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + payload
    fields = [
        f"WARC-Type: {record_type}",
        f"warc-record-id: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: 2020-01-01T00:{seconds // 60:02}:{seconds % 60:02}Z",
        f"Content-Length: {len(block)}",
    ]
    return (
        "\r\n".join(["WARC/1.1", *fields, *extra, "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def _make_response(
    record_id,
    url,
    seconds,
    headers=('ETag: "1"',),
    payload=b"page",
    status=200,
    extra=(),
):
    return _make_record(
        "response", record_id, url, seconds, status, headers, payload, extra
    )


def _make_revisit(
    record_id, url, seconds, headers=('ETag: "1"',), profile=NOT_MODIFIED_PROFILE
):
    return _make_record(
        "revisit", record_id, url, seconds, 304, headers, extra=[profile]
    )


def _parse_and_resolve(spark, records):
    parsed_df = parse_records(
        spark.createDataFrame([(raw,) for raw in records], "record binary")
    )
    conflicting_columns = [
        "url",
        "capture",
        "original",
        "slice",
        "stored",
        "fresh",
        "outcome",
    ]
    return resolve_revisits(
        parsed_df.withColumns(dict.fromkeys(conflicting_columns, lit(0)))
    )


def test_canonicalizes_urls(spark):
    expected_by_url = {
        "HTTP://Example.COM:80": "http://example.com/",
        " <https://example.com:443/A?b=2&utm_source=x&a=1#top> ": "https://example.com/A?a=1&b=2",
        "https://example.com:80/?": "https://example.com:80/",
        "dns:example.com": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_by_url], "url string")
    assert_rows(
        urls_df.select("url", canonicalize_url(col("url"))), expected_by_url.items()
    )


def test_preserves_payload_and_updates_only_allowed_headers(spark):
    payload = b"\xff\x00\r\n\r\n" * 100_000
    stored_headers = [
        "Content-Type: a/b",
        'ETag: "é"',
        "Vary: A",
        "Vary: B",
        "Link: x:y,\r\n  z",
        "Age: 1",
    ]
    revisit_headers = [
        'etag: W/"é"',
        "Content-Type: c/d",
        "Connection: close",
        "VARY: C",
    ]
    records = [
        _make_response("r", "http://a/", 1, stored_headers, payload),
        _make_revisit("v", "HTTP://A", 2, revisit_headers),
    ]
    (row,) = _parse_and_resolve(spark, records).collect()
    assert (row.outcome, row.original_id, row.payload) == ("resolved", "r", payload)
    assert list(map(tuple, row.headers)) == [
        ("content-type", "a/b"),
        ("link", "x:y, z"),
        ("age", "1"),
        ("etag", 'W/"é"'),
        ("vary", "C"),
    ]


def test_all_outcomes_and_edge_case_records(spark):
    url = "http://a/"
    last_modified = "Last-Modified: Monday"
    records = [
        _make_response("old", url, 10),
        _make_response("tie-1", url, 20, ['ETag: "0"']),
        *[_make_response("tie-2", url, 20, ['ETag: "2"', last_modified])] * 2,
        _make_response("error", url, 21, status=500),
        _make_response("marked", url, 22, extra=["WARC-Truncated: length"]),
        _make_response("cut", url, 23)[:-6],
        _make_response("undated", url, 6_000),
        _make_response("nowhere", "", 1),
        _make_revisit("early", url, 10),
        *[_make_revisit("twice", url, 20)] * 2,
        _make_revisit("changed", url, 30, ['ETag: "1"', last_modified]),
        _make_revisit("by-date", url, 30, [last_modified]),
        _make_revisit("", url, 30, []),
        _make_revisit("no-date", url, 6_000),
        _make_revisit("no-url", "", 30),
        _make_revisit("elsewhere", "http://b/", 30),
        _make_revisit(
            "by-digest", url, 30, profile="WARC-Profile: identical-payload-digest"
        ),
        b"\xff not a record",
        b"",
        None,
    ]
    unmatched_ids = ["early", "no-date", "no-url", "elsewhere"]
    assert_rows(
        _parse_and_resolve(spark, records).select(
            "record_id", "original_id", "outcome", "payload"
        ),
        [
            *[("twice", "old", "resolved", b"page")] * 2,
            ("changed", "tie-2", "validator_mismatch", None),
            ("by-date", "tie-2", "resolved", b"page"),
            (None, "tie-2", "no_validator", None),
            *[
                (record_id, None, "no_earlier_response", None)
                for record_id in unmatched_ids
            ],
        ],
    )


@pytest.mark.parametrize("n_responses", [3, 60])
def test_resolves_skewed_url_across_partitions(spark, set_conf, set_limit, n_responses):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_limit(settings.HOT_KEY_ROWS, 5)
    rng = random.Random(1)
    visits = [
        (f"http://{rng.choice('abbbbc')}/", ts) for ts in rng.sample(range(3_600), 200)
    ]
    responses = visits[:n_responses]
    revisits = visits[n_responses:]
    records = [_make_response(ts, url, ts, payload=b"%d" % ts) for url, ts in responses]
    records += [_make_revisit(ts, url, ts) for url, ts in revisits]
    expected = []
    for url, ts in revisits:
        earlier_times = [
            resp_ts
            for resp_url, resp_ts in responses
            if resp_url == url and resp_ts < ts
        ]
        expected.append(
            (str(ts), b"%d" % max(earlier_times) if earlier_times else None)
        )
    assert_rows(
        _parse_and_resolve(spark, records).select("record_id", "payload"), expected
    )


def test_resolves_duplicate_records_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    url = "http://a/"
    records = [_make_response("r", url, 2), _make_revisit("v", url, 3)] * 60 + [
        _make_revisit("early", url, 2)
    ]
    resolved_df = _parse_and_resolve(spark, records).select(
        "record_id", "original_id", "payload"
    )
    assert_rows(resolved_df, [("v", "r", b"page")] * 60 + [("early", None, None)])


def test_payloads_are_shuffled_once(spark, capsys):
    _parse_and_resolve(
        spark, [_make_response("r", "http://a/", 1), _make_revisit("v", "http://a/", 2)]
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


@pytest.mark.parametrize(
    ("name", "encode"), [("a.warc", bytes), ("a.warc.gz", gzip.compress)]
)
def test_reads_records_from_plain_and_gzip_files(spark, tmp_path, name, encode):
    nested_warc = _make_response("inner-1", "http://b/", 1) + _make_response(
        "inner-2", "http://b/", 2
    )
    payloads = {
        "binary": random.Random(1).randbytes(9 << 20),
        "empty": b"",
        "archive": nested_warc,
        "mention": b"\nWARC/1.WARC/1.\nWARC/1.",
        "last": nested_warc,
    }
    records = [
        _make_response(id_, "http://a/", 1, payload=body)
        for id_, body in payloads.items()
    ]
    bad_length_record = _make_response("overstated", "http://a/", 1).replace(
        b"Length: ", b"Length: 9"
    )
    records.insert(1, bad_length_record)
    (tmp_path / name).write_bytes(b"".join(map(encode, records)))
    (tmp_path / f"empty-{name}").write_bytes(encode(b""))
    (tmp_path / f"other-{name}").write_bytes(encode(b"no archive"))

    parsed_df = parse_records(read_records(spark, str(tmp_path)))
    complete_payload = when(~col("truncated"), col("payload"))
    expected = [*payloads.items(), ("overstated", None), (None, None)]
    assert_rows(parsed_df.select("record_id", complete_payload), expected)


@pytest.mark.parametrize("split_bytes", [1 << 20, 20_000, 1_013])
def test_records_are_independent_of_split_boundaries(
    spark, tmp_path, set_conf, split_bytes
):
    set_conf("spark.sql.files.maxPartitionBytes", str(split_bytes))
    nested_record = _make_response(
        "inner", "http://b/", 1, payload=b"\xff\nWARC/1.0\r\n"
    )
    bodies = [
        b"plain",
        b"\nWARC/1.1 quoted\n" * 20,
        b"\n" + nested_record * 3,
        b"\nWARC/1.WARC/1.",
    ]
    records = [
        _make_response(n, "http://a/", n, payload=bodies[n % 4]) for n in range(80)
    ]
    records[40] = _make_response(
        40, "http://a/", 1, payload=(b"\nWARC/1." + b"x" * 700) * 100
    )
    records[8] = records[8].replace(b"Length: ", b"Length: 99999999999")
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    expected = [*(record.removesuffix(b"\n") for record in records[:-1]), records[-1]]
    assert_rows(read_records(spark, str(tmp_path)).select("record"), zip(expected))


def test_resolves_revisits_across_files_and_splits(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "5000")
    pages = {f"http://a/{i}": b"page %d" % i for i in range(100)}
    crawl = (_make_response(url, url, 1, payload=page) for url, page in pages.items())
    recrawl = (gzip.compress(_make_revisit(url, url, 2)) for url in pages)
    (tmp_path / "first.warc").write_bytes(b"".join(crawl))
    (tmp_path / "second.warc.gz").write_bytes(b"".join(recrawl))
    main(["resolve-revisits", f"{tmp_path}/*.warc*", f"{tmp_path}/out"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out").select("url", "payload"), pages.items()
    )


def test_archives_with_single_record_type(spark):
    assert_rows(_parse_and_resolve(spark, [_make_response("r", "http://a/", 1)]), [])
    revisit_only_df = _parse_and_resolve(spark, [_make_revisit("v", "http://a/", 2)])
    assert_rows(
        revisit_only_df.select("record_id", "outcome"), [("v", "no_earlier_response")]
    )


def test_empty_table(spark):
    assert_rows(_parse_and_resolve(spark, []), [])
