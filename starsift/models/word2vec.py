"""Word2Vec skip-gram with negative sampling (Mikolov et al., 2013) for vocabularies of any size.

The model is a table with two rows per token: its word vector and its context vector. Tokens are
hashed into blocks, which partitions the word-context pair counts into tiles that each need at most
two model blocks (Gemulla et al., 2011). The number of blocks grows with the vocabulary and corpus,
so the full model is never loaded into a task or the driver.

An epoch always has six passes, each over a sixth of the tiles. A tile receives only the vectors its
pairs reference, so the number shuffled per pass is bounded by the token and pair counts. With six
blocks, the tiles in a pass share no vectors. With more, they train replicas that are then merged.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expm1,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from starsift import settings
from starsift.operators.arrays import (
    extend,
    run_lengths,
    segment_sums,
    to_list_column,
    to_matrix,
)
from starsift.sources.scratch import RollingScratchTable, materialize

# `side` is 0 for word vectors and 1 for context vectors. `uses` lists the tiles that need the row.
_MODEL = "id bigint, side int, uses array<struct<pass:int,tile:int,visits:bigint>>, vector array<float>"

_PASSES = 6
_TILE_VISITS = 4_000_000

# Approximate fraction of the distance to its optimum a vector moves per sample at learning rate 1.
_PULL = 0.5

_NEGATIVES = 5
_GROUP = 16
_GROUPS_PER_STEP = 16
_LEARNING_RATE = 0.1


def train_token_vectors(
    documents_df: DataFrame,
    dimensions: int = 100,
    window: int = 5,
    min_count: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Train on a ``tokens`` array column and return ``token``, ``n_uses`` and ``vector``."""
    documents_df = materialize(documents_df.select("tokens"))
    vocab_df = materialize(
        documents_df.select(explode("tokens").alias("token"))
        .groupBy("token")
        .agg(count("*").alias("n_uses"))
        .filter(col("n_uses") >= min_count)
    )
    return with_trained_vectors(vocab_df, documents_df, dimensions, window, seed)


def with_trained_vectors(
    vocab_df: DataFrame,
    documents_df: DataFrame,
    dimensions: int = 100,
    window: int = 5,
    seed: int = 0,
    epochs: int = 3,
) -> DataFrame:
    """Add a ``vector`` to each distinct ``token``, trained on the ``tokens`` of ``documents_df``.

    Tokens that never appear in a context pair keep their random initial vector.
    """
    word_init = _random_vector(xxhash64("token", lit(seed)), dimensions, 1 / dimensions)
    documents_df = documents_df.filter(array_size("tokens") > 1)
    if window < 1 or documents_df.isEmpty():
        return vocab_df.withColumn("vector", word_init)

    pairs = materialize(_build_context_pairs(documents_df, window))
    n_samples = pairs.agg(F.sum("visits")).first()[0]
    block_tokens = settings.BLOCK_TOKENS.of(vocab_df.sparkSession)
    n_blocks = max(
        _PASSES,
        math.ceil(vocab_df.count() / block_tokens),
        math.ceil(math.sqrt(n_samples / _TILE_VISITS)),
    )
    pairs = materialize(_assign_tiles(pairs, n_blocks).sortWithinPartitions("pass"))
    # Initialize contexts at about unit norm so word vectors get a useful gradient from step one.
    context_init = _random_vector(
        xxhash64("token", lit(~seed)), dimensions, math.sqrt(12 / dimensions)
    )
    sides_df = vocab_df.select(
        "token", xxhash64("token").alias("id"), explode(lit([0, 1])).alias("side")
    )
    sides_df = materialize(
        sides_df.join(_tiles_per_model_row(pairs).hint("merge"), ["id", "side"], "left")
    )
    vector = when(col("side") == 0, word_init).otherwise(context_init)
    model = sides_df.select("id", "side", "uses", vector.alias("vector"))

    n_shuffled = sides_df.agg(F.sum(1 + array_size("uses") / _PASSES)).first()[0] or 0
    n_tasks = max(
        n_blocks, n_shuffled / (4 * block_tokens), n_samples / (_PASSES * _TILE_VISITS)
    )
    checkpoint = RollingScratchTable()
    n_passes = epochs * _PASSES
    n_tasks = math.ceil(n_tasks)
    for iteration in range(n_passes):
        rate = _LEARNING_RATE * (1 - iteration / n_passes)
        train_fn = partial(_train_tile, dimensions, rate, [seed, iteration])
        replicas_df = _replicate_to_tiles(model, iteration % _PASSES, rate, n_blocks)
        model = _map_tiles(
            pairs.filter(col("pass") == iteration % _PASSES),
            replicas_df,
            n_tasks,
            train_fn,
        )
        if n_blocks > _PASSES:
            model = _add_up(model, dimensions, n_tasks)
        if (iteration + 1) % _PASSES == 0:
            model = checkpoint.replace(model)
    word_vectors_df = model.filter(col("side") == 0).select(
        col("id").alias("_id"), "vector"
    )
    keyed_vocab_df = vocab_df.withColumn("_id", xxhash64("token"))
    return keyed_vocab_df.join(word_vectors_df.hint("merge"), "_id").drop("_id")


def _random_vector(key: Column, dimensions: int, width: float) -> Column:
    """Return a vector seeded by ``key``, uniform between ``-width / 2`` and ``width / 2``."""
    return transform(
        array_repeat(key, dimensions),
        lambda x, i: (xxhash64(x, i) * (width / 2.0**64)).cast("float"),
    )


def _build_context_pairs(documents_df: DataFrame, window: int) -> DataFrame:
    """Return each ``word`` and ``context`` pair that co-occurs within the window, with ``visits``.

    ``visits`` is the number of training samples per epoch. It is the square root of the pair's
    count, analogous to Word2Vec's subsampling of frequent words.
    """
    ids = transform("tokens", lambda token: xxhash64(token))
    right_context = explode(F.slice("ids", col("at") + 2, window))
    symmetric_pairs = array(array("low", "high"), array("high", "low"))
    return (
        documents_df.select(ids.alias("ids"))
        .select("ids", posexplode_outer("ids").alias("at", "first"))
        .select("first", right_context.alias("next"))
        .groupBy(
            least("first", "next").alias("low"), greatest("first", "next").alias("high")
        )
        .agg(F.round(sqrt(count("*"))).cast("int").alias("visits"))
        .select(explode(symmetric_pairs).alias("pair"), "visits")
        .select(col("pair")[0].alias("word"), col("pair")[1].alias("context"), "visits")
    )


def _assign_tiles(pairs: DataFrame, n_blocks: int) -> DataFrame:
    """Assign each pair a ``pass``, covering every sixth block diagonal, and a ``tile`` within it."""
    block = pmod("word", n_blocks)
    diagonal = pmod(pmod("context", n_blocks) - block, n_blocks)
    tile = floor(diagonal / _PASSES) * n_blocks + block
    return pairs.withColumns(
        {"pass": (diagonal % _PASSES).cast("int"), "tile": tile.cast("int")}
    )


def _tiles_per_model_row(pairs: DataFrame) -> DataFrame:
    """List the tiles that reference each model row. A row has at most one tile per block."""
    side_and_id = posexplode(array("word", "context")).alias("side", "id")
    return (
        pairs.select("pass", "tile", "visits", side_and_id)
        .groupBy("id", "side", "pass", "tile")
        .agg(F.sum("visits").alias("visits"))
        .groupBy("id", "side")
        .agg(sort_array(collect_list(struct("pass", "tile", "visits"))).alias("uses"))
    )


def _replicate_to_tiles(
    model: DataFrame, pass_index: int, rate: float, n_blocks: int
) -> DataFrame:
    """Replicate each row to every ``tile`` that uses it in this pass, and add an update ``scale``.

    Replicas with few samples move only slightly, so their updates are summed. Replicas with many
    samples converge, so their updates are averaged. Only the first replica keeps ``uses``. Rows
    unused in this pass are carried through in an arbitrary tile.
    """
    current_uses = F.filter("uses", lambda use: use["pass"] == pass_index)
    total_progress = aggregate(
        current_uses,
        lit(0.0),
        lambda acc, use: acc - expm1(-rate * _PULL * use["visits"]),
    )
    scaled_df = model.withColumn("scale", 1 / greatest(total_progress, lit(1.0)))
    is_first = coalesce("copy", lit(0)) == 0
    return scaled_df.select(
        "*", posexplode_outer(current_uses).alias("copy", "use")
    ).select(
        "id",
        "side",
        when(is_first, col("uses")).alias("uses"),
        "vector",
        "scale",
        is_first.alias("is_first"),
        coalesce("use.tile", pmod("id", n_blocks).cast("int")).alias("tile"),
    )


def _map_tiles(
    pairs: DataFrame, replicas_df: DataFrame, n_tasks: int, train_fn: Callable
) -> DataFrame:
    """Cogroup pairs and model replicas by tile, and apply ``train_fn`` to each tile."""
    pair_groups, replica_groups = (
        df.repartitionById(n_tasks, "tile").groupBy("tile")
        for df in (pairs, replicas_df)
    )
    return pair_groups.cogroup(replica_groups).applyInArrow(
        lambda left, right: train_fn(left, right), _MODEL
    )


def _add_up(replicas_df: DataFrame, dimensions: int, n_tasks: int) -> DataFrame:
    """Merge replicas into one row per token and side by summing their vectors."""

    def sum_replicas(rows: pa.Table) -> pa.Table:
        sort_keys = (rows["uses"].is_null(), rows["id"], rows["side"])
        rows = rows.take(
            np.lexsort([key.to_numpy() for key in sort_keys])
        ).combine_chunks()
        sizes = run_lengths(rows.to_batches()[0], ["id", "side"])
        sums = segment_sums(to_matrix(rows["vector"].chunk(0), dimensions), sizes)
        first_rows = rows.select(["id", "side", "uses"]).take(np.cumsum(sizes) - sizes)
        return extend(first_rows, vector=to_list_column(sums.astype(np.float32)))

    bucketed_df = replicas_df.withColumn("task", pmod("id", n_tasks).cast("int"))
    return (
        bucketed_df.repartitionById(n_tasks, "task")
        .groupBy("task")
        .applyInArrow(sum_replicas, _MODEL)
    )


def _train_tile(
    dimensions: int, rate: float, seed: list[int], pairs: pa.Table, rows: pa.Table
) -> pa.Table:
    """Train one tile and return each row's scaled update, plus the old vector for first replicas.

    Samples are processed in small groups. A positive group holds observed pairs. A negative group
    holds independently drawn words and contexts, every combination of which is a negative sample.
    """
    rows = rows.sort_by([("side", "ascending"), ("id", "ascending")]).combine_chunks()
    old_vectors = to_matrix(rows["vector"].combine_chunks(), dimensions).astype(
        np.float32
    )
    vectors = old_vectors.copy()
    rng = np.random.default_rng(seed)
    positives = _positive_sample_groups(pairs, rows, rng)
    negatives = _negative_sample_groups(positives.reshape(-1, 2), rng)
    groups = np.concatenate([positives, negatives])
    order = rng.permutation(len(groups))
    pair_mask = np.eye(_GROUP, dtype=np.float32)
    for start in range(0, len(groups), _GROUPS_PER_STEP):
        batch_indices = order[start : start + _GROUPS_PER_STEP]
        word_indices = groups[batch_indices, :, 0]
        context_indices = groups[batch_indices, :, 1]
        word_vecs = vectors[word_indices]
        context_vecs = vectors[context_indices]
        # Offset logits by the prior log-odds, or all vectors would drift one way to learn that bias.
        probs = 0.5 + 0.5 * np.tanh(
            0.5 * (word_vecs @ context_vecs.mT - math.log(_NEGATIVES))
        )
        is_positive = (batch_indices < len(positives))[:, None, None]
        errors = rate * np.where(is_positive, pair_mask * (1 - probs), -probs)
        _apply_updates(
            vectors,
            word_indices.ravel(),
            (errors @ context_vecs).reshape(-1, dimensions),
        )
        _apply_updates(
            vectors,
            context_indices.ravel(),
            (errors.mT @ word_vecs).reshape(-1, dimensions),
        )
    scales, is_first = (
        rows[name].to_numpy()[:, None] for name in ("scale", "is_first")
    )
    contributions = (
        scales.astype(np.float32) * (vectors - old_vectors) + is_first * old_vectors
    )
    return extend(
        rows.select(["id", "side", "uses"]), vector=to_list_column(contributions)
    )


def _apply_updates(vectors: np.ndarray, rows: np.ndarray, updates: np.ndarray) -> None:
    """Add each row's updates in place, divided by sqrt(update count) to avoid overshooting."""
    unique_rows, inverse, counts = np.unique(
        rows, return_inverse=True, return_counts=True
    )
    is_unique = counts[inverse] == 1
    vectors[rows[is_unique]] += updates[is_unique]
    repeated = np.flatnonzero(counts > 1)[:, None]
    weights = (inverse == repeated) / np.sqrt(counts[repeated], dtype=np.float32)
    vectors[unique_rows[repeated[:, 0]]] += weights @ updates


def _positive_sample_groups(
    pairs: pa.Table, rows: pa.Table, rng: np.random.Generator
) -> np.ndarray:
    """Return shuffled groups of row indices, repeating each in-vocabulary pair ``visits`` times."""
    n_words = int(np.searchsorted(rows["side"].to_numpy(), 1))
    words = pc.index_in(pairs["word"], rows["id"][:n_words])
    contexts = pc.add(pc.index_in(pairs["context"], rows["id"][n_words:]), n_words)
    valid_pairs = pa.table(
        [words, contexts, pairs["visits"]], ["word", "context", "visits"]
    ).drop_null()
    words, contexts, sample_counts = (
        column.to_numpy() for column in valid_pairs.columns
    )
    order = np.argsort(contexts * len(rows) + words)
    order = rng.permutation(np.repeat(order, sample_counts[order]))
    order = np.resize(order, (math.ceil(len(order) / _GROUP), _GROUP))
    return np.stack([words[order], contexts[order]], axis=-1)


def _negative_sample_groups(
    positive_pairs: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return groups of words and contexts sampled independently from the positive pairs."""
    n_groups = math.ceil(_NEGATIVES * len(positive_pairs) / _GROUP**2)
    sample_indices = rng.integers(
        max(len(positive_pairs), 1), size=(n_groups, _GROUP, 2)
    )
    return positive_pairs[sample_indices, [0, 1]]
