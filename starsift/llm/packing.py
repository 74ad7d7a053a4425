"""Pack documents into training sequences with multiple length tiers (based on Yao et al., 2025).

1. **Route.** Split documents longer than the largest tier into full-length sequences. Assign the
   remainder, like any shorter document, to the smallest tier that fits it.
2. **Pack.** Pack each tier with best-fit decreasing, starting from the largest tier.
3. **Fill.** Fill the remaining gaps with whole chunks from smaller tiers. Split a chunk only for
   gaps that are still open after that.
4. **Balance.** Sort each tier's sequences by attention cost and group them into training steps with
   equal token counts, so that the devices sharing a step finish at the same time.

Packing runs in the task that reads the text, on pools of a few megabytes, and needs no shuffle. At
most one sequence per pool is not completely full.
"""

import os
from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import count, groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from starsift.llm.columns import coalesce_to_empty
from starsift.llm.texts import (
    to_binary_array,
    bounded_slices,
    gather_ranges,
    sizes_to_offsets,
    release_memory,
)
from starsift.llm.tokenizing import BatchTokenizer
from starsift.operators.skew import repartition_if_small

_NUMERIC_COLUMNS = (
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "tier",
    "step_id",
)

# Sequence and step ids are a per-partition counter plus the partition id shifted by this many bits.
_PARTITION_SHIFT = 33


class DocumentChunk(NamedTuple):
    """A slice of ``length`` tokens at offset ``start`` of the document at index ``row`` in the pool."""

    length: int
    row: int
    start: int


@dataclass
class SequenceBin:
    """A training sequence being packed, with a capacity of ``tier`` tokens."""

    tier: int
    pieces: list[DocumentChunk] = field(default_factory=list)

    @property
    def gap(self) -> int:
        """Remaining capacity in tokens."""
        return self.tier - sum(chunk.length for chunk in self.pieces)

    @property
    def cost(self) -> int:
        """Attention cost, assuming each chunk attends only to itself."""
        return sum(chunk.length**2 for chunk in self.pieces)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    tiers: Sequence[int] = (128, 256, 512, 1024),
    eos_token_id: int = 0,
    tokens_per_step: int = 16_384,
    pool_bytes: int = 6 << 20,
) -> DataFrame:
    """Tokenise every row, append ``eos_token_id``, and assign each token to exactly one sequence.

    Returns one row per chunk: ``doc_id``, the chunk's ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, the sequence's ``tier`` and
    ``step_id``, and the token ``ids`` as little-endian 32-bit integers. A null or empty text yields
    only the EOS token. Every row is packed, including rows with a null or duplicate ``doc_id``.

    ``tokenizer_file`` is read on the driver. Sequence and step ids are unique but not consecutive.
    The output depends on each partition's contents but not on its row order, so a retried task
    produces the same chunks.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or tokens_per_step < tiers[-1]:
        raise ValueError("tiers must be positive, and a step must hold the longest one")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # Workers reuse broadcast values across tasks, which also preserves the cache of encoded words.
    tokenizer_state = documents.sparkSession.sparkContext.broadcast(
        vars(BatchTokenizer(tokenizer_json))
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = BatchTokenizer.sharing(tokenizer_state.value)
        base_id = TaskContext.get().partitionId() << _PARTITION_SHIFT
        sequence_ids = count(base_id)
        step_ids = count(base_id)
        for batch in batches:
            for pool in bounded_slices(
                pc.binary_length(batch["text"]).to_numpy(), pool_bytes
            ):
                token_ids, offsets = tokenizer.encode(batch["text"][pool])
                token_ids = np.insert(token_ids, offsets[1:], eos_token_id)
                lengths = np.diff(offsets) + 1
                steps = group_into_balanced_steps(
                    pack_tiers(lengths.tolist(), tiers), tokens_per_step
                )
                placements = np.array(
                    list(_iter_placements(steps, sequence_ids, step_ids))
                )
                yield _build_chunk_batch(
                    placements, batch["doc_id"][pool], token_ids, lengths
                )
                release_memory()

    texts = repartition_if_small(documents.select("doc_id", "text")).select(
        col("doc_id").cast("bigint").alias("doc_id"),
        make_valid_utf8(coalesce_to_empty("text")).alias("text"),
    )
    schema = ", ".join(
        [*(f"{name} bigint" for name in ("doc_id", *_NUMERIC_COLUMNS)), "ids binary"]
    )
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, schema
    )


def pack_tiers(lengths: Sequence[int], tiers: Sequence[int]) -> list[SequenceBin]:
    """Run the route, pack and fill stages on the given document lengths. ``tiers`` must be ascending."""
    max_tier, bins, pending = tiers[-1], [], []
    for row, length in enumerate(lengths):
        remainder = length % max_tier
        bins += [
            SequenceBin(max_tier, [DocumentChunk(max_tier, row, start)])
            for start in range(0, length - remainder, max_tier)
        ]
        if remainder:
            pending.append(DocumentChunk(remainder, row, length - remainder))
    for lower_tier, tier in reversed(list(zip([0, *tiers], tiers))):
        tier_bins, pending = _pack_best_fit(pending, tier, lower_tier)
        _fill_gaps(tier_bins, pending)
        bins += [seq for seq in tier_bins if seq.pieces]
    for seq in bins:
        seq.tier = tiers[bisect_left(tiers, seq.tier - seq.gap)]
    return bins


def group_into_balanced_steps(
    bins: Sequence[SequenceBin], tokens_per_step: int
) -> Iterator[list[SequenceBin]]:
    """Yield groups of same-tier sequences with similar cost. A tier's last group may be partial."""
    sorted_bins = sorted(bins, key=lambda seq: (-seq.tier, -seq.cost))
    for tier, tier_bins in groupby(sorted_bins, key=lambda seq: seq.tier):
        tier_bins, step_size = list(tier_bins), tokens_per_step // tier
        yield from (
            tier_bins[i : i + step_size] for i in range(0, len(tier_bins), step_size)
        )


def _pack_best_fit(
    chunks: list[DocumentChunk], tier: int, lower_tier: int
) -> tuple[list[SequenceBin], list[DocumentChunk]]:
    """Pack chunks with best-fit decreasing. Chunks that fit ``lower_tier`` never open a new bin."""
    bins, gaps, unplaced = [], [], []
    for chunk in sorted(chunks, reverse=True):
        best_fit = bisect_left(gaps, (chunk.length, 0))
        if best_fit < len(gaps):
            gap, bin_index = gaps.pop(best_fit)
        elif chunk.length > lower_tier:
            gap, bin_index = tier, len(bins)
            bins.append(SequenceBin(tier))
        else:
            unplaced.append(chunk)
            continue
        bins[bin_index].pieces.append(chunk)
        insort(gaps, (gap - chunk.length, bin_index))
    return bins, unplaced


def _fill_gaps(bins: list[SequenceBin], pending: list[DocumentChunk]) -> None:
    """Fill gaps in place by splitting ``pending`` chunks, then chunks from the emptiest bin."""
    unfilled = deque(sorted((seq for seq in bins if seq.gap), key=lambda seq: seq.gap))
    while unfilled and (pending or len(unfilled) > 1):
        target = unfilled[0]
        source = pending or unfilled[-1].pieces
        length, row, start = source.pop()
        n_moved = min(length, target.gap)
        target.pieces.append(DocumentChunk(n_moved, row, start))
        if n_moved < length:
            source.append(DocumentChunk(length - n_moved, row, start + n_moved))
        if not unfilled[-1].pieces:
            unfilled.pop()
        if not target.gap:
            unfilled.popleft()


def _iter_placements(
    steps: Iterator[list[SequenceBin]],
    sequence_ids: Iterator[int],
    step_ids: Iterator[int],
) -> Iterator[tuple[int, ...]]:
    for step, step_id in zip(steps, step_ids):
        for seq, sequence_id in zip(step, sequence_ids):
            offset = 0
            for chunk in seq.pieces:
                yield *chunk, sequence_id, offset, seq.tier, step_id
                offset += chunk.length


def _build_chunk_batch(
    placements: np.ndarray,
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_tokens: np.ndarray,
) -> pa.RecordBatch:
    lengths, rows, starts, *placement_columns = placements.T
    flat_tokens = gather_ranges(
        token_ids, sizes_to_offsets(doc_tokens)[rows] + starts, lengths
    ).astype("<u4", copy=False)
    chunk_bytes = to_binary_array(
        flat_tokens, flat_tokens.itemsize * sizes_to_offsets(lengths)
    ).cast(pa.binary())
    columns = [
        doc_ids.take(rows),
        starts,
        lengths,
        doc_tokens[rows],
        *placement_columns,
        chunk_bytes,
    ]
    return pa.record_batch(columns, ["doc_id", *_NUMERIC_COLUMNS, "ids"])
