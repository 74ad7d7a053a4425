"""Jobs that read headerless photo files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starsift.plans import photos, tag_index
from starsift.sources import index_files
from starsift.sources.lines import read_lines, write_lines
from starsift.sources.long_lines import read_in_sections
from starsift.sources.scratch import store


def load_photos(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load well-formed photo lines and quarantine malformed ones.

    Writes the ``photos`` as a table and the ``rejected`` lines, unchanged, as text.
    """
    lines = read_lines(spark, source)
    write_lines(photos.filter_malformed_lines(lines), f"{output}/rejected")
    return store(
        photos.parse_valid_photos(lines).select(*photos.PHOTO_COLUMNS),
        f"{output}/photos",
    )


def build_tag_index(
    spark: SparkSession, source: str, output: str, partitions: int = 3
) -> DataFrame:
    """Build an inverted index from tags to owners, as text files sorted by tag.

    A high-frequency tag's line is streamed to its file in chunks, so it may be of any length.
    """
    postings = tag_index.count_postings(
        photos.explode_tag_uses(read_lines(spark, source))
    )
    index_files.write_tag_index(tag_index.index_lines(postings), output, partitions)
    return index_files.read_tag_index(spark, output)


def compare_tag_indexes(
    spark: SparkSession,
    source: str,
    output: str,
    index: str,
    from_index: bool = False,
    long_lines: bool = False,
) -> DataFrame:
    """Compare the postings in existing index files with those computed from photo files.

    With ``from_index``, the input is a second set of index files. Malformed lines and entries are
    skipped. Writes all ``postings`` and a ``summary``, whose only status is 'same' if both match.
    With ``long_lines``, index lines may be of any length, at the cost of shuffling the text.
    """
    read_index = read_in_sections if long_lines else read_lines
    old_postings = tag_index.parse_valid_postings(read_index(spark, index))
    if from_index:
        new_postings = tag_index.parse_valid_postings(read_index(spark, source))
    else:
        new_postings = photos.explode_tag_uses(read_lines(spark, source)).withColumn(
            "n_uses", lit(1)
        )
    compared = store(
        tag_index.compare_postings(old_postings, new_postings), f"{output}/postings"
    )
    tag_index.summarize_comparison(compared).write.parquet(f"{output}/summary")
    return compared


def build_paged_tag_index(
    spark: SparkSession, source: str, output: str, page_size: int = 100
) -> DataFrame:
    """Build the tag index as a table of paginated owners, bounding row size for frequent tags."""
    postings = tag_index.count_postings(
        photos.explode_tag_uses(read_lines(spark, source))
    )
    return store(tag_index.paginate_postings(postings, page_size), output)
