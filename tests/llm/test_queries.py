"""Test the corpus reports on sample data against SQL, brute-force references or held-out labels."""

from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from starsift.llm import queries, queries_sql
from starsift.sources.tables import table_path
from tests.compare import assert_rows
from tests.llm import brute_force


def _read_column_by_id(data_dir: str, column: str) -> dict:
    table = pq.read_table(table_path(data_dir, "documents")).to_pydict()
    return dict(zip(table["doc_id"], table[column]))


@pytest.fixture(scope="module")
def texts(sample_dir):
    return _read_column_by_id(sample_dir, "text")


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.backoff_scores,
        queries.repeated_word_runs,
    ],
)
def test_report_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(table_path(sample_dir, table_name)).create_view(
                table_name
            )
        expected = connection.sql(getattr(queries_sql, query.__name__.upper()))
        result_df = query(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())


def test_packed_sequences(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_file())
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for doc_id, text in texts.items()
    }
    chunks = queries.packed_sequences(spark, sample_dir).collect()
    assert all(
        c.ids_crc32 == crc32(token_ids[c.doc_id][c.start : c.start + c.length])
        for c in chunks
    )
    n_tokens = sum(chunk.length for chunk in chunks)
    assert n_tokens == sum(map(len, token_ids.values()))
    assert n_tokens > 0.98 * sum(
        {chunk.sequence_id: chunk.tier for chunk in chunks}.values()
    )


def test_simhash_components(spark, sample_dir, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    components = brute_force.components(set(fingerprints.values()), 2)
    expected = [
        (
            doc_id,
            f"{fp:016x}",
            min(
                other_id
                for other_id, other_fp in fingerprints.items()
                if other_fp in components[fp]
            ),
        )
        for doc_id, fp in fingerprints.items()
    ]
    assert_rows(queries.simhash_components(spark, sample_dir), expected)


def test_secret_findings(spark, sample_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = ",".join(
            "%s:%d:%d" % finding for finding in brute_force.find_base_secrets(text)
        )
        counts = map(spans.count, ("assign", "access", "hex"))
        expected.append((doc_id, *counts, sha256(spans.encode()).hexdigest(), spans))
    assert_rows(queries.secret_findings(spark, sample_dir), expected)


def test_language_accuracy_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = _read_column_by_id(data_dir, "lang")
    rows = queries.document_languages(spark, data_dir).collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows)
    assert len(rows) == len(labels)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )


def test_repeated_byte_strings(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            length,
            length - len(retained),
            len(spans),
            sha256(bytes(retained)).hexdigest(),
        )
        for doc_id, length, spans, retained in brute_force.remove_repeats(
            texts.items(), bytes, 50
        )
    ]
    assert_rows(queries.repeated_byte_strings(spark, sample_dir), expected)
