"""Near-duplicate detection with SimHash (Charikar, 2002), using a meet-in-the-middle search.

Two fingerprints within Hamming distance ``radius`` are both within half that radius of some third
value. Each distinct fingerprint therefore emits every value in its half-radius Hamming ball, and
shuffling on those values puts near-duplicates in the same bucket. Fingerprints are deduplicated
first, so bucket size is bounded by the size of the ball: 65 at radius 2, and 2,081 at 3 or 4.

Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer words than the shingle
size forms a single shingle. A null or blank text has fingerprint 0, which matches like any other.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    col,
    explode,
    first,
    greatest,
    least,
    lit,
    struct,
)

from starsift.llm.columns import document_key, coalesce_to_empty
from starsift.operators.graphs import connected_components
from starsift.operators.skew import (
    broadcast_if_small,
    salted_join,
    repartition_if_small,
)
from starsift.sources.scratch import materialize

_BITS = 64
_SEED = 42
_KEY_BYTES = 64


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of ``text`` as a signed integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprint(content: bytes) -> int:
        words = content.lower().split()
        shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.int32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]

    @arrow_udf("bigint")
    def fingerprints(contents: pa.Array) -> pa.Array:
        return pa.array(
            (compute_fingerprint(content.as_py()) for content in contents), pa.int64()
        )

    return fingerprints(coalesce_to_empty(text).cast("binary"))


def find_spanning_edges(fingerprints: DataFrame, radius: int = 2) -> DataFrame:
    """Return edges ``a``, ``b`` between fingerprints within Hamming distance ``radius``.

    The ``fingerprint`` column must hold distinct values. The edges yield the same connected
    components as the full set of such pairs. Each bucket member is linked only to the member
    nearest the bucket's centre, which is within ``radius`` of both ends of any pair whose midpoint
    is that centre.
    """
    if radius < 0:
        raise ValueError("the radius cannot be negative")
    fingerprint = col("fingerprint")
    variants = fingerprints.select(
        fingerprint, explode(_hamming_ball_masks((radius + 1) // 2)).alias("flips")
    ).select(fingerprint.bitwiseXOR(col("flips")).alias("variant"), "flips")
    member = col("variant").bitwiseXOR(col("flips"))
    bucket_window = Window.partitionBy("variant").orderBy(bit_count("flips"), member)
    nearest = first(member).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        variants.select(nearest.alias("a"), member.alias("b"))
        .filter(bit_count(col("a").bitwiseXOR(col("b"))).between(1, radius))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest ID in the row's connected component. Duplicate rows are
    preserved. Null IDs sort last, so ``component_id`` is null only if the component has no other ID.
    """
    grouped = _with_representatives(documents, shingle_words, radius)
    return grouped.select(
        "document.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one unchanged row per connected component: the one with the smallest ID.

    Ties are broken by a hash of the text. If both ID and hash are equal, an arbitrary row is kept.
    """
    grouped = _with_representatives(documents, shingle_words, radius)
    is_representative = (col("document") == col("leader")).alias("leads")
    key_counts = grouped.groupBy("document", is_representative).count()
    duplicate_keys = materialize(key_counts.filter(~col("leads") | (col("count") > 1)))
    join_key = document_key(documents["doc_id"], documents["text"])

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        keys = broadcast_if_small(keys.select("document"), _KEY_BYTES)
        return documents.join(keys, join_key == keys["document"], how)

    unique_rows = filter_by_keys(duplicate_keys, "left_anti")
    tied_representatives = duplicate_keys.filter("leads")
    if tied_representatives.isEmpty():
        return unique_rows
    tied_rows = (
        filter_by_keys(tied_representatives, "left_semi")
        .select(join_key, struct("*"))
        .toDF("key", "row")
    )
    return unique_rows.union(tied_rows.dropDuplicates(["key"]).select("row.*"))


def _hamming_ball_masks(radius: int) -> Column:
    """Return an array literal of all bit masks with at most ``radius`` bits set."""
    bit_combinations = (
        bits for n in range(radius + 1) for bits in combinations(range(_BITS), n)
    )
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )
    return lit(masks.view(np.int64))


def _with_representatives(
    documents: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's ``fingerprint``, ``document`` key and ``leader``.

    ``leader`` is the document key of the representative of the row's connected component.
    """
    fingerprinted = materialize(
        repartition_if_small(documents.select("doc_id", "text")).select(
            document_key(col("doc_id"), col("text")).alias("document"),
            simhash(col("text"), shingle_words).alias("fingerprint"),
        )
    )
    sort_key = struct(col("document.doc_id").isNull().alias("unnamed"), "document")
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    labels = connected_components(
        find_spanning_edges(
            repartition_if_small(distinct_fingerprints.select("fingerprint")), radius
        )
    )
    labelled = materialize(
        distinct_fingerprints.join(
            labels.toDF("fingerprint", "component"), "fingerprint"
        )
    )
    component_min_keys = materialize(
        labelled.groupBy("component").agg(F.min("first").alias("first"))
    )
    relabelled = salted_join(
        labelled.drop("first"), component_min_keys, ["component"]
    ).drop("component")
    representatives = distinct_fingerprints.unionByName(relabelled).groupBy(
        "fingerprint"
    )
    representatives = materialize(
        representatives.agg(F.min("first")["document"].alias("leader"))
    )
    return salted_join(fingerprinted, representatives, ["fingerprint"])
