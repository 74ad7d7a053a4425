import os
from collections import Counter
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starsift.llm.packing import (
    DocumentChunk,
    group_into_balanced_steps,
    pack_documents,
    pack_tiers,
)
from starsift.llm.queries import default_tokenizer_file
from starsift.llm.tokenizing import BatchTokenizer
from tests.compare import assert_rows
from tests.llm.corpora import make_documents_df, edge_case_rows, overlapping_documents

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2028\u3000aé漢1.<'",
    "  ",
    "\n\n",
    "'s",
    " the",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer_pair(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return BatchTokenizer(tokenizer_json, remembered_words=50), Tokenizer.from_str(
        tokenizer_json
    )


@settings(max_examples=400, deadline=None)
@example(texts=["\n\n", "0"])
@given(st.lists(EDGE_CASE_TEXTS | st.text() | st.none(), min_size=1))
def test_batch_tokenizer_matches_reference_tokenizer(tokenizer_pair, texts):
    batch_tokenizer, reference_tokenizer = tokenizer_pair
    ids, offsets = batch_tokenizer.encode(pa.array(texts, pa.string()))
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


@given(st.lists(st.integers(1, 90), max_size=60))
def test_packs_each_token_once_with_at_most_one_partial_sequence(lengths):
    bins = pack_tiers(lengths, [4, 16, 32])
    chunks = [chunk for bin_ in bins for chunk in bin_.pieces]
    packed_tokens = sorted(
        (row, start + i) for length, row, start in chunks for i in range(length)
    )
    assert packed_tokens == [
        (row, i) for row, length in enumerate(lengths) for i in range(length)
    ]
    assert all(bin_.gap >= 0 for bin_ in bins) and all(chunk.length for chunk in chunks)
    assert sum(bin_.gap > 0 for bin_ in bins) <= 1


def test_short_documents_backfill_larger_tiers_unsplit_or_stay_in_their_tier():
    bins = pack_tiers([13, 3, 4, 2, 2], [4, 16])
    assert [(bin_.tier, bin_.pieces) for bin_ in bins] == [
        (16, [DocumentChunk(13, 0, 0), DocumentChunk(3, 1, 0)]),
        (4, [DocumentChunk(4, 2, 0)]),
        (4, [DocumentChunk(2, 4, 0), DocumentChunk(2, 3, 0)]),
    ]


def test_steps_group_sequences_by_tier_and_similar_cost():
    bins = pack_tiers([8, 5, 3, 8, 5, 3, 2, 2, 2], [2, 8])
    costs = [
        [bin_.cost for bin_ in step] for step in group_into_balanced_steps(bins, 16)
    ]
    assert costs == [[64, 64], [34, 34], [4, 4, 4]]


def test_chunks_reconstruct_every_document(spark):
    rows = edge_case_rows() + overlapping_documents(0)
    packed_df = pack_documents(
        make_documents_df(spark, rows), default_tokenizer_file(), pool_bytes=4_000
    )
    chunks = sorted(
        packed_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )
    for _, sequence_chunks in groupby(chunks, key=lambda chunk: chunk.sequence_id):
        n_tokens = 0
        for chunk in sequence_chunks:
            assert chunk.offset == n_tokens and len(chunk.ids) == 4 * chunk.length
            n_tokens += chunk.length
            assert n_tokens <= chunk.tier <= 1_024

    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, len(ids), position, token_id)
            for position, token_id in enumerate(ids)
        )
    assert expected == Counter(
        (chunk.doc_id, chunk.doc_tokens, position, token_id)
        for chunk in chunks
        for position, token_id in enumerate(
            np.frombuffer(chunk.ids, "<u4").tolist(), chunk.start
        )
    )


def test_packing_is_independent_of_row_order_within_partition(spark):
    forward_df, reversed_df = (
        pack_documents(
            make_documents_df(spark, rows).coalesce(1), default_tokenizer_file()
        )
        for rows in (overlapping_documents(0), overlapping_documents(0)[::-1])
    )
    assert_rows(forward_df, reversed_df.collect())


def test_empty_table(spark):
    assert_rows(
        pack_documents(make_documents_df(spark, []), default_tokenizer_file()), []
    )
