"""Text encoders that need no neural runtime. All can be used in any job that takes an encoder."""

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    lower,
    md5,
    octet_length,
    sort_array,
    struct,
    unhex,
    when,
)

from starsift import settings
from starsift.functions.text import tokens, words
from starsift.operators.arrays import segment_sums
from starsift.operators.centrality import merge_vector_sums, centroid
from starsift.operators.encoding import Encoder, StoredVectors, to_embeddings
from starsift.operators.skew import HotGroups, salted_join
from starsift.sources.scratch import materialize

_SMALL_ROW_BYTES = 8 << 10


def create_word_encoder(model: DataFrame) -> Encoder:
    """Create an encoder from a table of unique ``token``/``weights`` or ``word``/``vector`` rows.

    A text's embedding is the mean of its in-vocabulary word vectors, including repeats, and ignores
    case and word order. The model is broadcast only if it fits in ``spark.starsift.modelBytes``.
    """
    model_cols = (
        ("token", "weights") if "token" in model.columns else ("word", "vector")
    )
    model, spark = (
        model.select(*model_cols).toDF("token", "weights"),
        model.sparkSession,
    )
    max_bytes = settings.MODEL_BYTES.of(spark)
    table = _collect_if_small(model, max_bytes)
    if table is not None:
        return BroadcastWordEncoder(spark, table)
    dim = coalesce(array_size("weights"), lit(0))
    n_bytes, min_dim, max_dim = model.agg(
        F.sum(_row_bytes()), F.min(dim), F.max(dim)
    ).first()
    dimensions = _require_uniform_dimensions(min_dim, max_dim)
    if n_bytes <= max_bytes:
        return BroadcastWordEncoder(spark, model.toArrow())
    return JoinedWordEncoder(model, dimensions)


class BroadcastWordEncoder(Encoder):
    """Word encoder that broadcasts its model to every task. See :func:`create_word_encoder`."""

    def __init__(self, spark: SparkSession, model: pa.Table):
        dims = pc.list_value_length(model["weights"]).fill_null(0)
        self.dimensions = _require_uniform_dimensions(
            pc.min(dims).as_py(), pc.max(dims).as_py()
        )
        weights = (
            pc.list_flatten(model["weights"]).to_numpy().reshape(-1, self.dimensions)
        )
        self._model = spark.sparkContext.broadcast(
            (model["token"].combine_chunks(), weights)
        )

    def prepare(self, source: Column) -> Column:
        return words(source)

    def encode(self, prepared: pa.Array) -> np.ndarray:
        return self._average(prepared)[0]

    def directions(self, prepared: pa.Array) -> np.ndarray:
        return self._sum(prepared)[0]

    def with_embedding(self, df: DataFrame, column: str) -> DataFrame:
        @arrow_udf("n_words int, n_known int, embedding array<float>")
        def embed_words(prepared: pa.Array) -> pa.Array:
            means, n_known = self._average(prepared)
            n_words = pc.list_value_length(prepared).fill_null(0)
            fields = [n_words, n_known.astype(np.int32), to_embeddings(means)]
            return pa.StructArray.from_arrays(
                fields, ["n_words", "n_known", "embedding"]
            )

        embedded_df = df.withColumn("_described", embed_words(words(column)))
        return embedded_df.select("*", "_described.*").drop("_described")

    def _average(self, prepared: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's mean word vector and in-vocabulary word count."""
        sums, counts = self._sum(prepared)
        sums /= np.where(counts > 0, counts, np.nan)[:, None]
        return sums, counts

    def _sum(self, prepared: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        vocabulary, weights = self._model.value
        token_ids = pc.index_in(prepared.flatten(), value_set=vocabulary)
        row_indices = (
            pc.list_parent_indices(prepared).filter(token_ids.is_valid()).to_numpy()
        )
        counts = np.bincount(row_indices, minlength=len(prepared))
        return segment_sums(weights, counts, token_ids.drop_null().to_numpy()), counts


class JoinedWordEncoder(Encoder):
    """Word encoder that joins its model table once per distinct bag of words.

    See :func:`create_word_encoder`.
    """

    is_costly = True

    def __init__(self, model: DataFrame, dimensions: int):
        self.dimensions = dimensions
        self._model = model

    def encode(self, prepared: pa.Array) -> np.ndarray:
        raise TypeError("no task holds this model; use with_embedding or localize")

    def with_embedding(self, df: DataFrame, column: str) -> DataFrame:
        return self._with_means(df, column).select(
            *df.columns,
            coalesce(array_size("_words"), lit(0)).alias("n_words"),
            coalesce("_n_known", lit(0)).cast("int").alias("n_known"),
            col("_mean").cast("array<float>").alias("embedding"),
        )

    def localize(self, df: DataFrame, column: str) -> tuple[DataFrame, str, Encoder]:
        vector_col = f"_{column}_vector"
        encoded_df = self._with_means(df, column).select(
            *df.columns, col("_mean").alias(vector_col)
        )
        return materialize(encoded_df), vector_col, StoredVectors(self.dimensions)

    def _with_means(self, df: DataFrame, column: str) -> DataFrame:
        bags_df = df.withColumn("_words", sort_array(words(column)))
        bags_df = materialize(
            bags_df.withColumn("_bag", unhex(md5(array_join("_words", " "))))
        )
        tokens_df = bags_df.dropDuplicates(["_bag"]).select(
            "_bag", explode("_words").alias("token")
        )
        # Force a sort-merge join: Spark estimates array sizes as a single element, so it might
        # otherwise broadcast a table that is far too large.
        matched_df = salted_join(tokens_df, self._model.hint("merge"), ["token"])
        weight = lit(1).cast("bigint").alias("total_weight")
        sums_df = merge_vector_sums(
            matched_df.select("_bag", weight, col("weights").alias("vector_sum")),
            ["_bag"],
        )
        means_df = sums_df.select("_bag", "total_weight", centroid()).toDF(
            "_bag", "_n_known", "_mean"
        )
        return HotGroups.find(bags_df, ["_bag"]).join(
            bags_df, means_df, "left", hint="merge"
        )


class HashingEncoder(Encoder):
    """Signed feature hashing of lower-cased tokens (Weinberger et al., 2009).

    Requires no model, and captures lexical overlap rather than semantic similarity.
    """

    def __init__(self, dimensions: int = 512):
        self.dimensions = dimensions

    def prepare(self, source: Column) -> Column:
        return tokens(lower(source))

    def encode(self, prepared: pa.Array) -> np.ndarray:
        row_indices, buckets, sums = self._entries(prepared)
        matrix = np.zeros((len(prepared), self.dimensions))
        matrix[row_indices, buckets] = sums
        matrix[prepared.is_null().to_numpy(zero_copy_only=False)] = np.nan
        return matrix

    def sparse_vector(self, source: Column) -> Column:
        """Return a struct of the non-zero ``buckets``, in ascending order, and their ``sums``."""

        @arrow_udf("buckets array<int>, sums array<int>")
        def encode_sparse(prepared: pa.Array) -> pa.Array:
            row_indices, *fields = self._entries(prepared)
            offsets = np.searchsorted(row_indices, np.arange(len(prepared) + 1)).astype(
                np.int32
            )
            lists = [
                pa.ListArray.from_arrays(offsets, field.astype(np.int32))
                for field in fields
            ]
            return pa.StructArray.from_arrays(lists, ["buckets", "sums"])

        return encode_sparse(self.prepare(source))

    def _entries(self, prepared: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, bucket and sum of each non-zero cell, hashing distinct tokens once."""
        dict_array = pc.dictionary_encode(prepared.flatten())
        unique_tokens = dict_array.dictionary.cast(pa.binary()).to_pylist()
        hashes = _digests_to_uint32(_md5(token).digest() for token in unique_tokens)[
            dict_array.indices.to_numpy()
        ]
        flat_indices = pc.list_parent_indices(prepared).to_numpy() * self.dimensions
        flat_indices, inverse = np.unique(
            flat_indices + hashes % self.dimensions, return_inverse=True
        )
        sums = np.bincount(inverse, np.where(hashes < 2**31, 1, -1))
        return *np.divmod(flat_indices[sums != 0], self.dimensions), sums[sums != 0]


class TextHashEncoder(Encoder):
    """Encodes each distinct text as a pseudorandom vector derived only from the text.

    Component ``i`` is the hash of ``text:i``, scaled to between -0.5 and 0.5. Different texts get
    nearly orthogonal vectors, as in an untrained Word2Vec model, but no vocabulary is stored and
    the output is deterministic across runs.
    """

    is_costly = True

    def __init__(self, dimensions: int = 100):
        self.dimensions = dimensions

    def encode(self, prepared: pa.Array) -> np.ndarray:
        hashes = _digests_to_uint32(
            self._digests(prepared.drop_null().cast(pa.binary()).to_pylist())
        )
        matrix = np.full((len(prepared), self.dimensions), np.nan)
        is_valid = prepared.is_valid().to_numpy(zero_copy_only=False)
        matrix[is_valid] = hashes.reshape(-1, self.dimensions) / 2**32 - 0.5
        return matrix

    def _digests(self, texts: list[bytes]) -> Iterator[bytes]:
        suffixes = [b":%d" % component for component in range(self.dimensions)]
        for prefix_hasher in map(_md5, texts):
            for suffix in suffixes:
                hasher = prefix_hasher.copy()
                hasher.update(suffix)
                yield hasher.digest()


def _collect_if_small(model: DataFrame, max_bytes: int) -> pa.Table | None:
    """Collect a model without sizing it first; return None if rows are too many or one is too large.

    Both row count and row size are capped, so at most ``max_bytes`` reach the driver.
    """
    max_rows = max_bytes // _SMALL_ROW_BYTES
    row = when(_row_bytes() <= _SMALL_ROW_BYTES, struct("token", "weights"))
    table = model.select(row.alias("row")).limit(max_rows).select("row.*").toArrow()
    return table if len(table) < max_rows and not table["token"].null_count else None


def _row_bytes() -> Column:
    return octet_length("token") + 4 * array_size("weights")


def _require_uniform_dimensions(min_dim: int | None, max_dim: int | None) -> int:
    if not min_dim or min_dim != max_dim:
        raise ValueError(
            f"the model needs vectors of one length, not {min_dim} to {max_dim}"
        )
    return max_dim


def _md5(data: bytes):
    return hashlib.md5(data, usedforsecurity=False)


def _digests_to_uint32(digests: Iterable[bytes]) -> np.ndarray:
    """Return the first 32 bits of each MD5 digest, unsigned, so other tools can reproduce them."""
    return np.frombuffer(b"".join(digests), dtype=">u4")[::4].astype(np.int64)
