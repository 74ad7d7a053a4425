"""Parse WARC records (ISO 28500) and resolve "not modified" revisits to their original responses.

When a server returns 304 to a crawler, the archive stores only that response. The page content
comes from the latest earlier full response for the same URL, provided the cache validators match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    concat,
    exists,
    get,
    last,
    least,
    length,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    try_to_timestamp,
    when,
    xxhash64,
)

from starsift.llm.columns import select_evaluated_once, bind_once
from starsift.operators.skew import salted_join
from starsift.sources.scratch import materialize

# Headers that a 304 response may update in a stored one (RFC 9110, 15.4.5, and RFC 9111, 3.2).
# Headers that describe the stored payload or the connection are excluded.
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

_BLANK_LINE = "\r\n\r\n"
_URL_PARTS_PATTERN = r"^<?([^:/?#]+://[^/?#>]*)([^?#>]*)\??([^#>]*)"
_DEFAULT_PORT_PATTERN = r"^(http://.*):80$|^(https://.*):443$"


def parse_records(raw_records: DataFrame) -> DataFrame:
    """Parse the uncompressed binary ``record`` column into WARC and HTTP fields.

    Returns ``record_id``, ``warc_type``, ``target_uri``, ``warc_date``, ``profile`` and
    ``truncated``, plus the HTTP ``status``, ``headers`` (pairs of lowercase ``name`` and ``value``)
    and ``payload``. Missing or malformed fields are null. A record is truncated if it has a
    WARC-Truncated header or is shorter than its Content-Length.
    """
    record = col("record").cast("binary")
    header_text = substring_index(record.cast("string"), _BLANK_LINE, 2)
    header_blocks = split(make_valid_utf8(header_text), _BLANK_LINE)
    warc_header_bytes = octet_length(
        substring_index(record.cast("string"), _BLANK_LINE, 1)
    )
    parts = raw_records.select(
        select_evaluated_once(
            record=record,
            heads=header_blocks,
            block_start=warc_header_bytes + len(_BLANK_LINE),
            payload_start=octet_length(header_text) + len(_BLANK_LINE),
        )
    )

    def get_warc_field(name: str) -> Column:
        value = regexp_extract(get("heads", 0), rf"(?i)\n{name}:([^\r\n]*)", 1)
        return nullif(trim(value), lit(""))

    def parse_header(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        value = btrim(substr(line, length(name) + 2), lit(" \t"))
        return struct(lower(name).alias("name"), value.alias("value"))

    http_headers = get("heads", 1)
    status = regexp_extract(http_headers, r"^HTTP/\S+ (\d{3})", 1).try_cast("int")
    unfolded_headers = regexp_replace(http_headers, r"\r\n[ \t]+", " ")
    header_lines = regexp_extract_all(unfolded_headers, lit(r"\n([^\s:]+:[^\r\n]*)"), 1)
    block_end = col("block_start") + get_warc_field("Content-Length").try_cast(
        "int"
    ).cast("bigint")
    payload_size = least(block_end, length("record")) - col("payload_start")
    is_incomplete = coalesce(block_end > length("record"), lit(True))
    return parts.select(
        get_warc_field("WARC-Record-ID").alias("record_id"),
        lower(get_warc_field("WARC-Type")).alias("warc_type"),
        get_warc_field("WARC-Target-URI").alias("target_uri"),
        try_to_timestamp(get_warc_field("WARC-Date")).alias("warc_date"),
        get_warc_field("WARC-Profile").alias("profile"),
        (get_warc_field("WARC-Truncated").isNotNull() | is_incomplete).alias(
            "truncated"
        ),
        status.alias("status"),
        transform(header_lines, parse_header).alias("headers"),
        substring("record", col("payload_start") + 1, payload_size.cast("int")).alias(
            "payload"
        ),
    )


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of an absolute URL, or null for any other input.

    The scheme and host are lowercased and query parameters are sorted. The default port, the
    fragment and ``utm_`` parameters are dropped, and an empty path becomes ``/``.
    """
    origin, path, query = (
        regexp_extract(trim(url), _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    parameters = F.filter(
        split(query, "&"), lambda p: (p != "") & ~p.startswith("utm_")
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return concat(
        nullif(regexp_replace(lower(origin), _DEFAULT_PORT_PATTERN, "$1$2"), lit("")),
        regexp_replace(path, "^$", "/"),
        coalesce(concat(lit("?"), query), lit("")),
    )


def resolve_revisits(
    records: DataFrame, permitted_headers: Sequence[str] = PERMITTED_HEADERS
) -> DataFrame:
    """One row for each server-not-modified revisit among :func:`parse_records`.

    It has the revisit's ``record_id``, canonical ``url`` and ``warc_date``, the ``original_id`` and
    ``original_date`` of the latest strictly earlier, complete 200 response, and an ``outcome``:

    * ``resolved``: the ETags agree weakly, or one side has none and Last-Modified agrees. Only then
      are there a ``payload`` and ``headers``: the original's, with ``permitted`` ones replaced.
    * ``validator_mismatch``: the page changed in between, and that version was not captured.
    * ``no_validator``: the two records have no validator in common.
    * ``no_earlier_response``, which also holds for a revisit without a usable URL or date.

    Of responses with the same date the largest id wins, and repeats of a response count once. A
    repeated revisit is reported each time.
    """
    is_revisit = (col("warc_type") == "revisit") & col("profile").rlike(
        "server-not-modified"
    )
    is_full = (col("warc_type") == "response") & (col("status") == 200)
    is_full &= ~col("truncated").eqNullSafe(True) & col("warc_date").isNotNull()
    capture = struct(
        canonicalize_url(col("target_uri")).alias("url"),
        "warc_date",
        is_full.eqNullSafe(True).alias("is_full"),
        "record_id",
        xxhash64("headers", "payload").alias("content_hash"),
    )
    captures = records.filter(is_revisit | is_full).select(
        capture.alias("capture"), when(is_revisit, col("headers")).alias("fresh")
    )
    revisits = materialize(_with_latest_response(_range_partition_captures(captures)))
    # Match the materialized key's exact type so deduplication and the join share one payload shuffle.
    join_key = capture.cast(revisits.schema["original"].dataType)
    originals = records.filter(is_full).select(
        select_evaluated_once(
            original=join_key, stored=col("headers"), payload=col("payload")
        )
    )
    originals = originals.dropDuplicates(["original"]).hint("merge")
    is_unmatched = col("original").isNull()
    joined = salted_join(
        revisits.filter(~is_unmatched), originals, ["original"]
    ).unionByName(revisits.filter(is_unmatched), allowMissingColumns=True)

    def validators_match(name: str) -> Column:
        return _get_cache_validator("stored", name) == _get_cache_validator(
            "fresh", name
        )

    is_valid = col("valid")
    outcome = (
        when(is_unmatched, "no_earlier_response")
        .when(is_valid, "resolved")
        .when(~is_valid, "validator_mismatch")
        .otherwise("no_validator")
    )
    return joined.withColumn(
        "valid", coalesce(validators_match("etag"), validators_match("last-modified"))
    ).select(
        "capture.record_id",
        "capture.url",
        "capture.warc_date",
        col("original.record_id").alias("original_id"),
        col("original.warc_date").alias("original_date"),
        outcome.alias("outcome"),
        when(
            is_valid, _merge_headers([name.lower() for name in permitted_headers])
        ).alias("headers"),
        when(is_valid, col("payload")).alias("payload"),
    )


def _range_partition_captures(captures: DataFrame) -> DataFrame:
    """Range-partition the captures by URL and date, and add the partition id as ``slice``.

    A frequently crawled URL or a heavily duplicated record spans many partitions, avoiding skew.
    """
    indexed = materialize(captures.withColumn("row", monotonically_increasing_id()))
    partitioned = indexed.repartitionByRange("capture", "row").drop("row")
    return materialize(partitioned.withColumn("slice", spark_partition_id()))


def _with_latest_response(partitioned: DataFrame) -> DataFrame:
    """As-of join each revisit to the ``capture`` of its ``original`` response, if there is one.

    The last response before each partition is carried over through a broadcast table with one row
    per partition.
    """
    response = when(col("capture.is_full"), col("capture"))
    preceding_partitions = Window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = (
        partitioned.groupBy("slice")
        .agg(F.max(response).alias("last"))
        .select("slice", F.max("last").over(preceding_partitions).alias("handed_on"))
    )
    url_window = Window.partitionBy("slice", "capture.url").orderBy("capture")
    running_window = url_window.rowsBetween(Window.unboundedPreceding, 0)
    latest = coalesce(
        last(response, ignorenulls=True).over(running_window), "handed_on"
    )
    original = when(col("latest.url") == col("capture.url"), col("latest"))
    return (
        partitioned.join(broadcast(carryover), "slice")
        .withColumn("latest", latest)
        .filter(~col("capture.is_full"))
        .select("capture", "fresh", original.alias("original"))
    )


def _get_cache_validator(headers_column: str, name: str) -> Column:
    first_match = get(
        F.filter(headers_column, lambda header: lower(header["name"]) == name), 0
    )
    return nullif(regexp_replace(first_match["value"], "^W/", ""), lit(""))


def _merge_headers(permitted_headers: list[str]) -> Column:
    def apply_updates(updates: Column) -> Column:
        def is_retained(header: Column) -> Column:
            return ~exists(
                updates, lambda update: lower(update["name"]) == lower(header["name"])
            )

        return concat(F.filter("stored", is_retained), updates)

    return bind_once(
        F.filter("fresh", lambda header: lower(header["name"]).isin(permitted_headers)),
        apply_updates,
    )
