"""Unoptimized pure-Python reference implementations of the corpus operators."""

import math
import re
from collections import Counter
from itertools import groupby

import xxhash

from tests.llm.corpora import Rows


def alphanumeric_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def sliding_windows(items, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def consecutive_runs(positions: set[int]) -> list[tuple[int, int]]:
    grouped = groupby(enumerate(sorted(positions)), key=lambda pair: pair[1] - pair[0])
    runs = ([position for _, position in group] for _, group in grouped)
    return [(run[0], run[-1] + 1) for run in runs]


def contamination(rows: Rows, benchmark: Rows, window: int = 10):
    item_ids_by_ngram = {}
    for item_id, text in benchmark:
        if words := alphanumeric_words(text):
            for ngram in sliding_windows(words, min(window, len(words))):
                item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    for doc_id, text in rows:
        words = alphanumeric_words(text)
        matched_positions = set()
        matched_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(sliding_windows(words, width)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), consecutive_runs(matched_positions), len(
            matched_positions
        ), sorted(matched_ids - {None})


def simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = sliding_windows(words, min(3, len(words))) if words else []
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(fingerprints: set[int], max_distance: int) -> dict[int, frozenset[int]]:
    clusters = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for a in fingerprints:
        for b in fingerprints:
            if ((a ^ b) % 2**64).bit_count() <= max_distance:
                merged = clusters[a] | clusters[b]
                clusters.update(dict.fromkeys(merged, merged))
    return clusters


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = [
        (
            "assign",
            [
                m
                for m in re.finditer(assignment_pattern, text or "", re.I | re.A)
                if len(m[2]) >= 6
            ],
        ),
        (
            "access",
            [m for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20],
        ),
        ("hex", [m for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]),
    ]
    return sorted(
        ((kind, *m.span()) for kind, matches in matches_by_kind for m in matches),
        key=lambda f: f[1],
    )


def backoff_scores(rows: Rows, training: Rows | None, order: int, alpha: float = 0.4):
    def count_ngrams(texts) -> Counter:
        counts = Counter()
        for words in map(alphanumeric_words, texts):
            counts[()] += len(words)
            counts.update(
                ngram
                for n in range(1, order + 1)
                for ngram in sliding_windows(words, n)
            )
        return counts

    model_counts = count_ngrams(
        text for _, text in (rows if training is None else training)
    )
    for doc_id, text in rows:
        words, held_out_counts = alphanumeric_words(text), count_ngrams(
            [text] if training is None else []
        )
        log10_score, n_backed_off, n_unknown = 0.0, 0, 0
        for end in range(1, len(words) + 1):
            ngram, factor = tuple(words[max(0, end - order) : end]), 1.0
            while ngram and model_counts[ngram] == held_out_counts[ngram]:
                ngram, factor = ngram[1:], factor * alpha
            count = model_counts[ngram] - held_out_counts[ngram] if ngram else 1
            log10_score += math.log10(
                factor
                * count
                / max(1, model_counts[ngram[:-1]] - held_out_counts[ngram[:-1]])
            )
            n_backed_off = n_backed_off + (factor < 1)
            n_unknown = n_unknown + (not ngram)
        yield doc_id, len(words), n_backed_off, n_unknown, log10_score


def remove_repeats(rows: Rows, tokenize, window: int):
    """Yield each row's ID, token count, removed spans and remaining tokens after deduplication."""
    ranked_docs = [
        (math.inf if i is None else i, i, tokenize((text or "").encode()))
        for i, text in rows
    ]
    min_rank = {}
    for rank, _, tokens in ranked_docs:
        for ngram in sliding_windows(tokens, window):
            min_rank[ngram] = min(rank, min_rank.get(ngram, math.inf))
    for rank, doc_id, tokens in ranked_docs:
        duplicate_starts = [
            start
            for start, ngram in enumerate(sliding_windows(tokens, window))
            if min_rank[ngram] < rank
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        remaining_tokens = [
            token
            for position, token in enumerate(tokens)
            if position not in removed_positions
        ]
        yield doc_id, len(tokens), consecutive_runs(removed_positions), remaining_tokens
