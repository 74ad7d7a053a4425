"""The inverted index from tags to owners, and the reports derived from it.

``tag_uses`` is the output of :func:`starsift.plans.photos.explode_tag_uses`, and ``postings`` is
the output of :func:`count_postings`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    left,
    length,
    lit,
    log,
    map_from_entries,
    max_by,
    regexp_extract,
    sort_array,
    split,
    struct,
    substring_index,
    when,
    year,
)

from starsift import settings
from starsift.functions.parsing import timestamp_day
from starsift.functions.text import strip_text
from starsift.functions.vectors import rounded
from starsift.operators import histograms
from starsift.operators.ranking import number_rows, top_k_per_group
from starsift.operators.skew import HotGroups, salted_join
from starsift.sources.index_files import IndexLines
from starsift.sources.scratch import materialize

# Keep chunks small: a task may get many chunks of a hot tag, and Spark buffers 100+ groups at once.
_HOT_TAG_CHUNK_OWNERS = 250


def count_postings(tag_uses: DataFrame, *aggregates: Column) -> DataFrame:
    """Build the long-format index: ``tag``, ``owner``, ``n_uses`` and any extra ``aggregates``."""
    return tag_uses.groupBy("tag", "owner").agg(count("*").alias("n_uses"), *aggregates)


def index_lines(postings: DataFrame) -> IndexLines:
    """Format each tag's index line, e.g. ``sea<TAB>ann=2, bob=1,``, in chunks of bounded size.

    Most lines fit in one chunk. A hot tag's owners get distributed row numbers and are split into
    many chunks, so no single row or task has to hold the full line.
    """
    entry = concat("owner", lit("="), col("n_uses").cast("string"), lit(","))
    entries = materialize(postings).select("tag", "owner", entry.alias("text"))
    hot_tags = HotGroups.find(entries, ["tag"], settings.IN_MEMORY_ROWS)
    chunked = hot_tags.outside(entries).withColumn("piece", lit(0).cast("bigint"))
    if hot_tags:
        chunk_size = min(
            _HOT_TAG_CHUNK_OWNERS, settings.IN_MEMORY_ROWS.of(postings.sparkSession)
        )
        chunk_id = floor(col("position") / chunk_size)
        numbered = number_rows(hot_tags.inside(entries), ["tag"], ["owner"])
        chunked = chunked.union(numbered.select(*entries.columns, chunk_id))
    prefix = when(col("piece") == 0, concat("tag", lit("\t"))).otherwise(" ")
    sorted_entries = sort_array(collect_list(struct("owner", "text")))
    text = concat(prefix, array_join(sorted_entries["text"], " "))
    return IndexLines(
        chunked.groupBy("tag", "piece").agg(text.alias("text")), bool(hot_tags)
    )


def parse_index_lines(lines: DataFrame) -> DataFrame:
    """Parse each index ``line`` into one row per entry, with ``tag``, ``owner`` and ``n_uses``.

    Owners may be in any order and may contain ``=``. A malformed entry has its raw text in
    ``rejected``. A line without exactly two fields is rejected as a whole, with a null tag.
    """
    fields = split(strip_text("line"), "\t", -1)
    has_two_fields = array_size("fields") == 2
    entries = when(has_two_fields, split(col("fields")[1], "(?<=,) ")).otherwise(
        array("line")
    )
    count_suffix = substring_index("entry", "=", -1)
    owner = strip_text(left("entry", length("entry") - length(count_suffix) - 1))
    n_uses = regexp_extract(count_suffix, r"\A([0-9]{1,12}),\z", 1).try_cast("bigint")
    is_valid = col("tag").isNotNull() & (col("owner") != "") & (col("n_uses") > 0)
    return (
        lines.withColumn("fields", fields)
        .withColumn("tag", when(has_two_fields, strip_text(col("fields")[0])))
        .select("tag", explode(entries).alias("entry"))
        .withColumns({"owner": owner, "n_uses": n_uses})
        .select(
            "tag", "owner", "n_uses", when(~is_valid.eqNullSafe(True), col("entry"))
        )
        .toDF("tag", "owner", "n_uses", "rejected")
    )


def parse_valid_postings(lines: DataFrame) -> DataFrame:
    """Parse index lines into ``tag``, ``owner`` and ``n_uses``, dropping malformed entries."""
    return parse_index_lines(lines).filter(col("rejected").isNull()).drop("rejected")


def compare_postings(old_postings: DataFrame, new_postings: DataFrame) -> DataFrame:
    """Diff two indexes by ``tag`` and ``owner``, returning ``n_old``, ``n_new`` and ``status``.

    The status is 'only_old', 'only_new', 'same' or 'different'. Duplicate postings on either side
    are summed. A union and a single aggregation avoid a join, and partial aggregation means even a
    heavily skewed key shuffles only one row per task.
    """
    n_old, n_new = col("n_old"), col("n_new")
    status = (
        when(n_new == 0, "only_old")
        .when(n_old == 0, "only_new")
        .when(n_old == n_new, "same")
        .otherwise("different")
    )
    return (
        old_postings.select("tag", "owner", "n_uses", lit(0))
        .union(new_postings.select("tag", "owner", lit(0), "n_uses"))
        .toDF("tag", "owner", "n_old", "n_new")
        .groupBy("tag", "owner")
        .agg(F.sum(n_old).alias("n_old"), F.sum(n_new).alias("n_new"))
        .withColumn("status", status)
    )


def summarize_comparison(comparison: DataFrame) -> DataFrame:
    """Count postings, tags, and old and new uses per ``status`` from :func:`compare_postings`."""
    return comparison.groupBy("status").agg(
        count("*").alias("n_postings"),
        count_distinct("tag").alias("n_tags"),
        F.sum("n_old").alias("n_old"),
        F.sum("n_new").alias("n_new"),
    )


def paginate_postings(postings: DataFrame, page_size: int = 100) -> DataFrame:
    """Split each tag's sorted owners into pages mapping up to ``page_size`` owners to use counts."""
    uses_by_owner = map_from_entries(
        sort_array(collect_list(struct("owner", "n_uses")))
    )
    return (
        number_rows(postings, ["tag"], ["owner"])
        .groupBy("tag", floor(col("position") / page_size).cast("int").alias("page"))
        .agg(
            F.min("owner").alias("first_owner"),
            uses_by_owner.alias("owners"),
            F.max("group_size").alias("n_owners"),
        )
    )


def summarize_tag_usage(tag_uses: DataFrame) -> DataFrame:
    """Compute each tag's use, photo and owner counts, top owner, and max and median uses per owner."""
    first_owner = F.min("owner").alias("first_owner")
    owner_stats = (
        histograms.cumulative_histogram(
            count_postings(tag_uses), ["tag"], "n_uses", first_owner
        )
        .groupBy("tag")
        .agg(
            histograms.value_sum().alias("n_uses"),
            F.sum("frequency").alias("n_owners"),
            max_by("first_owner", "value").alias("top_owner"),
            F.max("value").alias("max_uses"),
            histograms.median().alias("median_uses"),
        )
    )
    photo_counts = tag_uses.groupBy("tag").agg(
        count_distinct("photo_id").alias("n_photos")
    )
    return owner_stats.join(photo_counts, "tag").select(
        "tag", "n_uses", "n_photos", "n_owners", "top_owner", "max_uses", "median_uses"
    )


def collect_top_tags_by_owners(postings: DataFrame, k: int = 5) -> list[str]:
    """Collect the top ``k`` tags by owner count."""
    top_tags = _count_owners_per_tag(postings).orderBy(desc("n_owners"), "tag").limit(k)
    return [row.tag for row in top_tags.collect()]


def search_owners(
    postings: DataFrame, tags: Sequence[str], min_matches: int = 2
) -> DataFrame:
    """Find owners who used at least ``min_matches`` of ``tags``, with their matches and total uses."""
    return (
        postings.filter(col("tag").isin(list(tags)))
        .groupBy("owner")
        .agg(
            sort_array(collect_list("tag")).alias("matched_tags"),
            count("*").cast("int").alias("n_matched"),
            F.sum("n_uses").alias("n_uses"),
        )
        .filter(col("n_matched") >= min_matches)
    )


def top_tags_by_tfidf(postings: DataFrame, k: int = 5) -> DataFrame:
    """Return each owner's top ``k`` tags by TF-IDF, treating owners as documents."""
    postings = materialize(postings)
    total_owners = postings.select("owner").distinct().count()
    tfidf = rounded(col("n_uses") * log(total_owners / col("n_owners")))
    scored = salted_join(postings, _count_owners_per_tag(postings), ["tag"]).withColumn(
        "score", tfidf
    )
    return top_k_per_group(scored, ["owner"], [desc("score"), "tag"], k).select(
        "owner", "rank", "tag", "n_uses", "n_owners", "score"
    )


def top_tags_by_place_and_year(tag_uses: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` tags by owner count per place and year, skipping photos missing either."""
    group_keys = ["place_id", "year_taken"]
    counts = (
        tag_uses.withColumn("place_id", strip_text("place_id"))
        .withColumn("year_taken", year(timestamp_day("date_taken")))
        .filter((col("place_id") != "") & col("year_taken").isNotNull())
        .groupBy(*group_keys, "tag")
        .agg(count_distinct("owner").alias("n_owners"), count("*").alias("n_uses"))
    )
    ranked = top_k_per_group(
        counts, group_keys, [desc("n_owners"), desc("n_uses"), "tag"], k
    )
    return ranked.select(*group_keys, "rank", "tag", "n_owners", "n_uses")


def _count_owners_per_tag(postings: DataFrame) -> DataFrame:
    return postings.groupBy("tag").agg(count("*").alias("n_owners"))
