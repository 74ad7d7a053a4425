"""Test secret scanning and redaction. All credentials in this file are fake."""

from dataclasses import replace

import pytest

from starsift import settings
from starsift.llm.secret_scan import (
    DEFAULT_RULES,
    find_secrets,
    redact_secrets,
    update_ledger,
)
from starsift.sources.commits import AppendTable
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents_df,
    edge_case_rows,
    random_text,
)

HEX_TOKEN = "0123456789abcdef" * 2
FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2

TEXTS = [
    f'\N{CAMERA} é Token = "{HEX_TOKEN}" and {FAKE_ACCESS_KEY}',
    "password=short, API_KEY':'long-enough",
    "token=token = swallowed",
    f"{FAKE_ACCESS_KEY[:-1]} {HEX_TOKEN[:23]} {HEX_TOKEN[:24]}{FAKE_ACCESS_KEY}{HEX_TOKEN}",
    "pa\N{LATIN SMALL LETTER LONG S}sword=made-up-value",
    f"{random_text(6, 20_000)} secret:{FAKE_ACCESS_KEY} "
    + f"\N{CAMERA} {HEX_TOKEN} " * 300,
]
ROWS = [*edge_case_rows(), *enumerate(TEXTS), (0, TEXTS[0]), (None, TEXTS[0])]


@pytest.mark.parametrize("tight", [False, True])
def test_findings_match_brute_force_for_every_row(spark, tmp_path, set_limit, tight):
    if tight:
        set_limit(settings.BROADCAST_BYTES, 1)
        set_limit(settings.HOT_KEY_ROWS, 2)
    findings_df = find_secrets(
        make_documents_df(spark, ROWS), f"{tmp_path}/ledger"
    ).select("doc_id", "findings")
    assert_rows(
        findings_df,
        [(doc_id, brute_force.find_base_secrets(text)) for doc_id, text in ROWS],
    )


def test_detects_private_keys_and_web_tokens(spark, tmp_path):
    rows = [
        (1, "-----BEGIN RSA PRIVATE KEY-----\nMADEUP\n-"),
        (2, "x eyJmadeupup.eyJmadeupup.sig"),
    ]
    findings_df = find_secrets(
        make_documents_df(spark, rows), f"{tmp_path}/ledger"
    ).select("doc_id", "findings")
    assert_rows(
        findings_df, [(1, [("private_key", 0, 39)]), (2, [("web_token", 2, 29)])]
    )


def test_incremental_scan_covers_only_new_blobs_and_rule_versions(spark, tmp_path):
    ledger = AppendTable(spark, f"{tmp_path}/ledger")

    def scan_and_count_new_entries(rows, rules) -> int:
        update_ledger(make_documents_df(spark, rows), ledger.path, rules)
        return ledger.read_commit(ledger.labels()[-1]).count()

    access_key_rule, hex_rule = DEFAULT_RULES[1:3]
    history = [(1, HEX_TOKEN), (2, HEX_TOKEN), (2, "clean")]
    assert scan_and_count_new_entries(history, [access_key_rule, hex_rule]) == 4
    assert scan_and_count_new_entries(history, [access_key_rule, hex_rule]) == 0
    history += [(3, HEX_TOKEN), (1, FAKE_ACCESS_KEY)]
    assert scan_and_count_new_entries(history, [access_key_rule, hex_rule]) == 2
    stricter_rules = [access_key_rule, replace(hex_rule, min_length=40)]
    assert scan_and_count_new_entries(history, stricter_rules) == 3

    for rules, n_rows in (([access_key_rule, hex_rule], 4), (stricter_rules, 1)):
        findings_df = find_secrets(
            make_documents_df(spark, history), ledger.path, rules
        )
        assert findings_df.filter("size(findings) = 1").count() == n_rows


def test_redaction_replaces_only_matched_spans(spark, tmp_path):
    def redact(text):
        findings = brute_force.find_base_secrets(text)
        for start, end in brute_force.consecutive_runs(
            {i for f in findings for i in range(*f[1:])}
        )[::-1]:
            text = f"{text[:start]}[REDACTED]{text[end:]}"
        return text

    redacted_df = redact_secrets(make_documents_df(spark, ROWS), f"{tmp_path}/ledger")
    assert_rows(
        redacted_df.select("doc_id", "text"),
        [(doc_id, redact(text)) for doc_id, text in ROWS],
    )
    assert_extra_columns_preserved(redacted_df)


def test_empty_table(spark, tmp_path):
    assert_rows(find_secrets(make_documents_df(spark, []), f"{tmp_path}/ledger"), [])
