"""Queries that build and analyze the inverted index of photo tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.jobs import incremental
from starsift.jobs import photos as jobs
from starsift.jobs.incremental import TagIndexStore
from starsift.plans import estimates, photos, tag_graph, tag_index
from starsift.queries import inputs
from starsift.sources.scratch import scratch_path, store


def load_photo_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed photo lines into six string columns."""
    source_path = inputs.stage_text_files(spark, data_dir, "photo_lines")
    return jobs.load_photos(spark, source_path, scratch_path(spark))


def tag_owner_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index, with one line per tag listing its owners and their usage counts."""
    source_path = inputs.stage_text_files(spark, data_dir, "photo_lines")
    return jobs.build_tag_index(spark, source_path, scratch_path(spark))


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one (tag, owner) row per tag occurrence."""
    return _read_tag_uses(spark, data_dir).select("tag", "owner")


def tag_owner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences per tag and owner, producing the index in long format."""
    return tag_index.count_postings(_read_tag_uses(spark, data_dir))


def tag_postings_paged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the index in pages of 100 owners, so that popular tags don't produce oversized rows."""
    return store(
        tag_index.paginate_postings(tag_owner_counts(spark, data_dir)),
        scratch_path(spark),
    )


def tag_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's usage, photo and owner counts, top owner and median uses per owner."""
    return tag_index.summarize_tag_usage(_read_tag_uses(spark, data_dir))


def approx_tag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tag's distinct owner and photo counts without building its posting list."""
    return estimates.estimate_tag_reach(_read_tag_uses(spark, data_dir))


def tag_index_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the stored index for owners using at least two of the top five tags by owner count."""
    index_store = TagIndexStore(spark, scratch_path(spark))
    index_store.merge(inputs.photo_lines(spark, data_dir), "all")
    postings = index_store.table.read()
    return tag_index.search_owners(
        postings, tag_index.collect_top_tags_by_owners(postings)
    )


def tag_index_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest delivery into an index of all earlier deliveries and return the changes."""
    lines = inputs.photo_lines(spark, data_dir)
    latest_date = inputs.get_latest_delivery_date(lines)
    index_store = TagIndexStore(spark, scratch_path(spark))
    index_store.merge(lines.filter(col("delivered_on") < latest_date), "earlier")
    index_store.merge(
        lines.filter(col("delivered_on") == latest_date), latest_date.isoformat()
    )
    return index_store.changes_since(latest_date.isoformat())


def import_tag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import existing index text files into long format, skipping malformed lines and entries."""
    source_path = inputs.stage_text_files(spark, data_dir, "tag_index_lines")
    return incremental.import_tag_index(
        spark, source_path, scratch_path(spark), "archive"
    )


def compare_tag_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each posting's usage count between the existing index files and the photo files."""
    source_path = inputs.stage_text_files(spark, data_dir, "photo_lines")
    index_path = inputs.stage_text_files(spark, data_dir, "tag_index_lines")
    return jobs.compare_tag_indexes(spark, source_path, scratch_path(spark), index_path)


def owner_signature_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's top five tags by TF-IDF."""
    return tag_index.top_tags_by_tfidf(tag_owner_counts(spark, data_dir))


def top_tags_by_place_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tags by distinct owner count for each place and year."""
    return tag_index.top_tags_by_place_and_year(_read_tag_uses(spark, data_dir))


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag pairs that co-occur on at least two photos."""
    return tag_graph.compute_cooccurrence(inputs.photo_lines(spark, data_dir))


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's top five related tags, considering only pairs used by multiple owners."""
    return tag_graph.find_related_tags(tag_cooccurrence(spark, data_dir))


def tag_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each tag to its connected component in the graph of strongly co-occurring tags."""
    return tag_graph.find_tag_components(inputs.photo_lines(spark, data_dir))


def tag_owner_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HITS-style authority scores on the bipartite graph of tags and owners."""
    return tag_graph.compute_authority_scores(tag_owner_counts(spark, data_dir))


def approx_similar_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each owner's five approximate nearest neighbors by tag usage."""
    return tag_graph.find_similar_owners(tag_owner_counts(spark, data_dir))


def _read_tag_uses(spark: SparkSession, data_dir: str) -> DataFrame:
    return photos.explode_tag_uses(inputs.photo_lines(spark, data_dir))
