"""Graph analyses of tag co-occurrence and owner-tag relationships."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    lit,
    md5,
    sequence,
    sort_array,
    struct,
    when,
)

from starsift import settings
from starsift.operators.graphs import connected_components, compute_hits_scores
from starsift.operators.ranking import top_k_per_group
from starsift.operators.skew import HotGroups, salted_join, get_shuffle_partitions
from starsift.operators.sparse_neighbours import find_similar_items
from starsift.plans.photos import parse_tagged_photos
from starsift.sources.scratch import materialize

# Longer tag lists generate enough pairs to justify pruning and repartitioning them first.
_MAX_SHORT_LIST_TAGS = 24


def compute_cooccurrence(lines: DataFrame, min_lines: int = 2) -> DataFrame:
    """Return tag pairs sharing at least ``min_lines`` photos, with owner count and Jaccard index."""
    tag_lists = _count_distinct_tag_lists(lines, "owner")
    tag_counts = _count_lines_per_tag(tag_lists)
    pairs = (
        _generate_tag_pairs(tag_lists, tag_counts.filter(col("n_lines") >= min_lines))
        .groupBy("tag_a", "tag_b")
        .agg(
            F.sum("copies").alias("n_lines"), count_distinct("owner").alias("n_owners")
        )
    )
    return _with_jaccard(pairs.filter(col("n_lines") >= min_lines), tag_counts)


def find_related_tags(pairs: DataFrame, k: int = 5, min_owners: int = 2) -> DataFrame:
    """Return each tag's top ``k`` related tags by Jaccard index from :func:`compute_cooccurrence`.

    A pair needs at least ``min_owners`` owners, since a single owner's tagging is a weak signal.
    """
    both_directions = array(
        struct(col("tag_a").alias("tag"), col("tag_b").alias("related_tag")),
        struct(col("tag_b").alias("tag"), col("tag_a").alias("related_tag")),
    )
    candidates = pairs.filter(col("n_owners") >= min_owners).select(
        inline(both_directions), "*"
    )
    return top_k_per_group(
        candidates, ["tag"], [desc("jaccard"), "related_tag"], k
    ).select("tag", "rank", "related_tag", "n_owners", "jaccard")


def find_tag_components(
    lines: DataFrame, min_lines: int = 2, min_jaccard: float = 0.2
) -> DataFrame:
    """Find connected components of strongly co-occurring tags, labelled by their smallest tag."""
    tag_lists = _count_distinct_tag_lists(lines)
    tag_counts = _count_lines_per_tag(tag_lists)
    pairs = (
        _generate_tag_pairs(tag_lists, tag_counts.filter(col("n_lines") >= min_lines))
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("copies").alias("n_lines"))
    )
    scored = _with_jaccard(pairs.filter(col("n_lines") >= min_lines), tag_counts)
    edges = (
        scored.filter(col("jaccard") >= min_jaccard)
        .select("tag_a", "tag_b")
        .toDF("a", "b")
    )

    assignments = connected_components(edges).withColumnRenamed("node", "tag")
    components = assignments.groupBy("component").agg(
        F.min("tag").alias("group_tag"), count("*").alias("group_size")
    )
    return tag_counts.join(
        salted_join(assignments, components, ["component"]), "tag", "left"
    ).select(
        "tag",
        coalesce("group_tag", "tag").alias("group_tag"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def compute_authority_scores(postings: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute HITS scores on the bipartite owner-tag graph. Each side's scores sum to 1."""
    scores = compute_hits_scores(
        postings.select("owner", "tag").toDF("a", "b"), iterations
    )
    kind = when(col("side") == "a", "owner").otherwise("tag")
    return scores.select(
        kind.alias("kind"), "node", col("degree").alias("n_links"), "score"
    )


def find_similar_owners(
    postings: DataFrame, k: int = 5, min_similarity: float = 0.3
) -> DataFrame:
    """Find each owner's approximate ``k`` nearest neighbours by cosine similarity of tag usage."""
    entries = postings.select("owner", "tag", "n_uses").toDF("item", "feature", "value")
    matches = find_similar_items(entries, k, min_similarity)
    return matches.withColumnsRenamed({"item": "owner", "other": "similar_owner"})


def _count_distinct_tag_lists(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Count lines as ``copies`` per distinct sorted ``tags`` list and ``group_cols``."""
    tags = sort_array(array_distinct("tags")).alias("tags")
    return materialize(
        parse_tagged_photos(lines)
        .groupBy(*group_cols, tags)
        .agg(count("*").alias("copies"))
    )


def _count_lines_per_tag(tag_lists: DataFrame) -> DataFrame:
    exploded = tag_lists.select(explode("tags").alias("tag"), "copies")
    return materialize(exploded.groupBy("tag").agg(F.sum("copies").alias("n_lines")))


def _generate_tag_pairs(tag_lists: DataFrame, frequent_tags: DataFrame) -> DataFrame:
    """Generate the pairs within each tag list, avoiding a self-join that hot tags would skew."""
    other_cols = tag_lists.drop("tags").columns
    is_short = array_size("tags") <= _MAX_SHORT_LIST_TAGS
    short_lists = (
        tag_lists.filter(is_short)
        .select(*other_cols, "tags", "tags")
        .toDF(*other_cols, "left", "right")
    )
    block_pairs = _generate_block_pairs(
        _filter_frequent_tags(tag_lists.filter(~is_short), frequent_tags)
    )
    return (
        short_lists.unionByName(block_pairs)
        .select(*other_cols, "right", explode("left").alias("tag_a"))
        .select(*other_cols, "tag_a", explode("right").alias("tag_b"))
        .filter(col("tag_a") < col("tag_b"))
    )


def _filter_frequent_tags(tag_lists: DataFrame, frequent_tags: DataFrame) -> DataFrame:
    """Remove tags that are too infrequent for any of their pairs to reach the minimum count."""
    other_cols = tag_lists.drop("tags").columns
    lists_with_id = tag_lists.withColumn("list_id", md5(array_join("tags", " ")))
    exploded = lists_with_id.select(
        *other_cols, "list_id", explode("tags").alias("tag")
    )
    return (
        salted_join(exploded, frequent_tags.select("tag"), ["tag"], "left_semi")
        .groupBy(*other_cols, "list_id")
        .agg(sort_array(collect_list("tag")).alias("tags"))
        .drop("list_id")
    )


def _generate_block_pairs(tag_lists: DataFrame) -> DataFrame:
    """Split tag lists into blocks and repartition the ``left``/``right`` block pairs."""
    block_size = settings.TILE_ROWS.of(tag_lists.sparkSession)

    def explode_block_starts(start: Column) -> Column:
        return explode(sequence(start, array_size("tags"), lit(block_size)))

    return (
        tag_lists.withColumn("left", explode_block_starts(lit(1)))
        .withColumn("right", explode_block_starts(col("left")))
        .withColumns(
            {side: F.slice("tags", side, block_size) for side in ("left", "right")}
        )
        .drop("tags")
        .repartition(get_shuffle_partitions(tag_lists))
    )


def _with_jaccard(pairs: DataFrame, tag_counts: DataFrame) -> DataFrame:
    joined = pairs = materialize(pairs)
    for side in "ab":
        side_counts = tag_counts.toDF(f"tag_{side}", f"lines_{side}")
        joined = HotGroups.find(pairs, [f"tag_{side}"]).join(joined, side_counts)
    union_size = col("lines_a") + col("lines_b") - col("n_lines")
    return joined.select(*pairs.columns, (col("n_lines") / union_size).alias("jaccard"))
