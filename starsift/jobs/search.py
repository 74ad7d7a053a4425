"""Semantic search over reviews. Reviews are encoded once and can then be queried repeatedly."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.operators.arrays import rowwise_dot
from starsift.operators.encoding import Encoder, Vectors
from starsift.operators.search import (
    PackedVectors,
    nearest_per_group,
    pack_unit_vectors,
)
from starsift.operators.skew import repartition_if_small
from starsift.plans.selection import with_polarity
from starsift.plans.texts import with_text
from starsift.sources.dumps import read_reviews
from starsift.sources.scratch import store

_DETAIL_COLUMNS = ("review_id", "product_id", "text")

# Neural model output varies slightly with the batch, so re-encoded vectors may not match exactly.
_MIN_PROBE_SIMILARITY = 0.9999


class EncodedReviews:
    """A stored table of reviews with their unit vectors, and the encoder that produced them."""

    def __init__(self, table: DataFrame, encoder: Encoder):
        self.table = table
        self.encoder = encoder

    @classmethod
    def build(cls, reviews: DataFrame, encoder: Encoder, path: str) -> "EncodedReviews":
        """Encode and store the positive and negative reviews that have a non-zero vector."""
        texts = repartition_if_small(
            with_text(with_polarity(reviews)).select("polarity", *_DETAIL_COLUMNS)
        )
        packed = pack_unit_vectors(texts, Vectors("text", encoder), texts.columns)
        return cls(store(packed, path, compression="zstd"), encoder)

    @classmethod
    def open(cls, spark: SparkSession, path: str, encoder: Encoder) -> "EncodedReviews":
        """Open a stored table, raising if the encoder does not reproduce the first row's vector."""
        index = cls(spark.read.parquet(path), encoder)
        for probe in index.table.select("text", "unit").take(1):
            stored = PackedVectors(encoder.dimensions).encode(
                pa.array([bytes(probe.unit)])
            )
            _, reencoded = index._encode([probe.text])
            if not (
                len(reencoded)
                and rowwise_dot(reencoded, stored)[0] >= _MIN_PROBE_SIMILARITY
            ):
                raise ValueError(f"the reviews in {path} were encoded by another model")
        return index

    def search(self, texts: Sequence[str], k: int = 10) -> DataFrame:
        """Return the exact ``k`` nearest reviews per polarity for each distinct ``search_text``.

        Ties are broken by ascending review id, product id and text. Duplicate reviews are ranked
        separately. A query with no vector, such as one with only out-of-vocabulary words, returns
        no rows.
        """
        if k < 1:
            raise ValueError("a search needs room for at least one result")
        query_texts, query_vectors = self._encode(list(dict.fromkeys(texts)))
        table = self.table if len(query_texts) else self.table.limit(0)
        nearest = nearest_per_group(
            table, query_vectors, "polarity", _DETAIL_COLUMNS, k
        )
        query_lookup = pa.table(
            {"query": np.arange(len(query_texts)), "search_text": query_texts}
        )
        results = nearest.join(
            table.sparkSession.createDataFrame(query_lookup), "query"
        )
        return results.select(
            "search_text", "polarity", "rank", *_DETAIL_COLUMNS, "similarity"
        )

    def _encode(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return the texts that encode to a non-zero vector, along with their unit vectors."""
        arrow_table = pa.table({"text": pa.array(texts, pa.string())})
        df = self.table.sparkSession.createDataFrame(arrow_table).filter(
            col("text").isNotNull()
        )
        packed = pack_unit_vectors(
            df, Vectors("text", self.encoder), ["text"]
        ).toArrow()
        return packed["text"], PackedVectors(self.encoder.dimensions).encode(
            packed["unit"]
        )


def index_reviews(
    spark: SparkSession, source: str, output: str, encoder: Encoder
) -> EncodedReviews:
    """Encode and store all positive and negative reviews, for search-reviews to search."""
    return EncodedReviews.build(read_reviews(spark, source), encoder, output)


def search_reviews(
    spark: SparkSession,
    source: str,
    output: str,
    encoder: Encoder,
    texts: list[str],
    k: int = 10,
) -> DataFrame:
    """Find the positive and negative reviews most semantically similar to the query texts.

    The input is the output of index-reviews, and the same encoder must be used.
    """
    return store(EncodedReviews.open(spark, source, encoder).search(texts, k), output)
