"""Parsing of photo lines: six tab-separated fields, with no header and no quoting.

Lines are stripped before they are split. An extra leading or trailing tab is therefore ignored,
while an empty first or last field leaves the line one field short.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_size, col, explode, get, split, when

from starsift.functions.text import strip_text, tokens
from starsift.operators.skew import repartition_if_small

# The fields of a photo line, in order.
PHOTO_COLUMNS = ("photo_id", "owner", "tags", "date_taken", "place_id", "accuracy")

OUTCOME_INDEXED = "indexed"


def parse_valid_photos(lines: DataFrame) -> DataFrame:
    """Keep lines with exactly six fields and add those fields as string columns."""
    fields = {name: get("_fields", index) for index, name in enumerate(PHOTO_COLUMNS)}
    valid_lines = _with_fields(lines).filter(
        array_size("_fields") == len(PHOTO_COLUMNS)
    )
    return valid_lines.withColumns(fields).drop("_fields")


def filter_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that :func:`parse_valid_photos` rejects."""
    return (
        _with_fields(lines)
        .filter(array_size("_fields") != len(PHOTO_COLUMNS))
        .drop("_fields")
    )


def parse_tagged_photos(lines: DataFrame) -> DataFrame:
    """Return valid photos with a non-empty, stripped ``owner`` and ``tags`` parsed as an array."""
    photos = parse_valid_photos(repartition_if_small(lines))
    parsed = photos.withColumns({"owner": strip_text("owner"), "tags": tokens("tags")})
    return parsed.filter(col("owner") != "")


def explode_tag_uses(lines: DataFrame) -> DataFrame:
    """Return one row per ``tag`` occurrence. Tags are case-sensitive and are not deduplicated."""
    return (
        parse_tagged_photos(lines)
        .withColumn("tag", explode("tags"))
        .drop("line", "tags")
    )


def with_line_outcome(lines: DataFrame) -> DataFrame:
    """Add each line's ``outcome``: the first reason it cannot be indexed, or 'indexed'."""
    n_fields = array_size("_fields")

    def is_blank(field: str) -> Column:
        return strip_text(get("_fields", PHOTO_COLUMNS.index(field))) == ""

    outcome = (
        when(strip_text("line") == "", "blank")
        .when(n_fields < len(PHOTO_COLUMNS), "too_few_fields")
        .when(n_fields > len(PHOTO_COLUMNS), "too_many_fields")
        .when(is_blank("owner"), "no_owner")
        .when(is_blank("tags"), "no_tags")
        .otherwise(OUTCOME_INDEXED)
    )
    return _with_fields(lines).withColumn("outcome", outcome).drop("_fields")


def _with_fields(lines: DataFrame) -> DataFrame:
    # Exploding a one-element array stops Spark from re-evaluating the split in downstream filters.
    return lines.withColumn(
        "_fields", explode(array(split(strip_text("line"), "\t", -1)))
    )
