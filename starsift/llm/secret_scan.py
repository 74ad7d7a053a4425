"""Incremental secret scanning using only built-in Spark functions.

The input has one row per version of each path, with a ``text`` column and any other columns. Each
text is content-addressed by its SHA-256 (``blob``). A ledger records every scanned (blob, rule
version) pair, including those with no findings. Each run scans only the pairs missing from the
ledger, then joins the findings back to all rows. A duplicate or unchanged text therefore costs one
hash, and editing a rule triggers a rescan for that rule only. The ledger stores offsets, never the
secrets themselves.

A row's result depends only on its text. Null and empty texts have no findings.
"""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    floor,
    inline,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from starsift.llm.columns import (
    select_evaluated_once,
    complement_spans,
    bind_once,
    coalesce_to_empty,
    span,
)
from starsift.operators.skew import broadcast_if_small, fits_broadcast, salted_join
from starsift.sources.commits import AppendTable
from starsift.sources.scratch import materialize

_BLOB_BYTES = 96
_FINDING_BYTES = 48

# Spark locates a character by scanning from the start of the string, so split long texts first.
_BLOCK_CHARS = 512


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regex.

    Leftmost non-overlapping matches are reported if ``group`` has at least ``min_length``
    characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Patterns for common credential formats.
DEFAULT_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]*"),
)


def find_secrets(
    versions: DataFrame, ledger_path: str, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Update the ledger and add a ``findings`` column to every row.

    Each finding has a ``kind`` and ``start`` and ``end`` offsets in code points. Findings are
    sorted by start, then by rule order. An existing ``findings`` column is overwritten.
    """
    joined = _with_findings(versions, ledger_path, rules)
    row_with_findings = col("row").withField("findings", coalesce("findings", array()))
    return joined.select(row_with_findings.alias("row")).select("row.*")


def redact_secrets(
    versions: DataFrame,
    ledger_path: str,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Return all rows with each finding in ``text`` replaced by ``marker``.

    Overlapping or adjacent findings are merged and replaced by a single marker.
    """
    text = col("row.text")
    findings = col("findings")

    def build_redacted_text(blocks: Column) -> Column:
        def extract_gap_text(gap: Column) -> Column:
            first_block, last_block = (
                floor(gap[bound] / _BLOCK_CHARS) for bound in ("start", "end")
            )
            block_text = array_join(
                F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
            )
            return substring(
                block_text, gap["start"] % _BLOCK_CHARS + 1, gap["end"] - gap["start"]
            )

        return array_join(
            transform(complement_spans(findings, length(text)), extract_gap_text),
            marker,
        )

    blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)
    redacted = when(findings.isNull(), text).otherwise(
        bind_once(blocks, build_redacted_text)
    )
    joined = _with_findings(versions, ledger_path, rules)
    return joined.select(col("row").withField("text", redacted).alias("row")).select(
        "row.*"
    )


def update_ledger(
    versions: DataFrame, ledger_path: str, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Scan new (blob, rule) pairs and commit them atomically, so a failed run is safe to retry.

    Returns the ledger entries for the given texts and rules: ``blob``, ``rule`` and ``spans``.
    """
    if not rules:
        raise ValueError("at least one rule is needed")
    ledger = AppendTable(versions.sparkSession, ledger_path)
    rule_versions = lit([rule.version for rule in rules])
    texts = versions.select(
        select_evaluated_once(blob=_content_hash(), text=coalesce_to_empty("text"))
    )
    input_blobs = None
    if ledger.labels():
        blobs = materialize(texts.select("blob").distinct())
        input_blobs = broadcast_if_small(blobs, _BLOB_BYTES)
        existing_entries = ledger.read().join(input_blobs, "blob", "left_semi")
        scanned_rules = existing_entries.groupBy("blob").agg(
            collect_set("rule").alias("seen")
        )
        missing_rules = array_except(rule_versions, coalesce("seen", array())).alias(
            "rules"
        )
        pending = blobs.join(scanned_rules, "blob", "left").select(
            "blob", missing_rules
        )
        pending = materialize(pending.filter(size("rules") > 0))
        if fits_broadcast(pending, _BLOB_BYTES):
            texts = texts.join(broadcast(pending.select("blob")), "blob", "left_semi")
        texts_to_scan = texts.dropDuplicates(["blob"]).join(
            pending.hint("merge"), "blob"
        )
    else:
        texts_to_scan = texts.dropDuplicates(["blob"]).withColumn(
            "rules", rule_versions
        )
    ledger.commit(_scan(texts_to_scan, dict.fromkeys(rules)), uuid.uuid4().hex)
    entries = ledger.read().filter(array_contains(rule_versions, col("rule")))
    return (
        entries
        if input_blobs is None
        else entries.join(input_blobs, "blob", "left_semi")
    )


def _content_hash() -> Column:
    return unhex(sha2(coalesce_to_empty("text"), 256))


def _scan(texts_to_scan: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return one ledger entry per ``blob`` and pending rule in its ``rules`` column.

    Spark does not expose match offsets, so they are computed as a running sum of the match lengths
    and the lengths of the text skipped before each match.
    """
    steps = (
        texts_to_scan.select(
            "blob", "rules", inline(array(*map(_rule_scan_steps, rules)))
        )
        .filter(array_contains("rules", col("rule")))
        .select("blob", "rule", posexplode_outer("steps").alias("index", "step"))
        .select("blob", "rule", "index", "step.*")
    )
    running_window = Window.partitionBy("blob", "rule").orderBy("index")
    with_offsets = steps.withColumn(
        "end", F.sum(col("skipped") + col("length")).over(running_window)
    )
    match_span = when(col("counts"), span(col("end") - col("length"), col("end")))
    return with_offsets.groupBy("blob", "rule").agg(
        sort_array(collect_list(match_span)).alias("spans")
    )


def _rule_scan_steps(rule: SecretRule) -> Column:
    def build_step(match: Column, skipped: Column) -> Column:
        group_text = (
            regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return struct(
            length(skipped).alias("skipped"),
            length(match).alias("length"),
            (length(group_text) >= rule.min_length).alias("counts"),
        )

    should_scan = array_contains("rules", rule.version) & col("text").rlike(
        rule.pattern
    )
    matches = regexp_extract_all("text", lit(rule.pattern), 0)
    steps = when(
        should_scan, zip_with(matches, split("text", rule.pattern), build_step)
    )
    return struct(lit(rule.version).alias("rule"), steps.alias("steps"))


def _with_findings(
    versions: DataFrame, ledger_path: str, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return each input row as a ``row`` struct with its blob's ``findings`` (null if none)."""
    rule_rank = array_position(lit([rule.version for rule in rules]), col("rule")).cast(
        "int"
    )
    kinds = lit([rule.kind for rule in rules])

    def to_finding(match: Column) -> Column:
        kind = element_at(kinds, match["rank"]).alias("kind")
        return struct(kind, match["start"].alias("start"), match["end"].alias("end"))

    sorted_matches = sort_array(collect_list(struct("start", "rank", "end")))
    findings = materialize(
        update_ledger(versions, ledger_path, rules)
        .select("blob", rule_rank.alias("rank"), inline("spans"))
        .groupBy("blob")
        .agg(transform(sorted_matches, to_finding).alias("findings"))
    )
    rows = versions.select(_content_hash().alias("blob"), struct("*").alias("row"))
    if fits_broadcast(findings, _BLOB_BYTES + _FINDING_BYTES * size("findings")):
        return rows.join(broadcast(findings), "blob", "left")
    return salted_join(rows, findings.hint("merge"), ["blob"], "left")
