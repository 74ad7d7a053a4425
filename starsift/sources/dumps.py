"""Readers for review dumps: tab-separated UTF-8 files that start with a header line.

Only a file's first line determines its schema, and it is validated before any record is read. Later
lines never fail a load: exact repeats of the header are skipped, which supports concatenated files,
and any other line is parsed as a record, even if it resembles a header.
"""

import csv
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    lit,
    min_by,
    mode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from starsift import settings
from starsift.functions.names import normalize_header_names
from starsift.sources import files
from starsift.sources.lines import read_lines
from starsift.sources.openings import FirstLine, filter_lines_by_file, read_first_lines

# The fields of a review dump, in file order.
DUMP_COLUMNS = (
    "review_id",
    "customer_id",
    "product_id",
    "star_rating",
    "helpful_votes",
    "verified_purchase",
    "review_body",
    "review_date",
)


class LayoutError(ValueError):
    """A dump file has an unexpected header, so its fields would map to the wrong columns."""

    def __init__(self, first_line: FirstLine, expected: str):
        super().__init__(
            f"dump files differ in the names or order of their columns: {first_line.file} opens "
            f"with {first_line.line!r:.300}, not with {expected!r:.300}"
        )
        self.file = first_line.file


@dataclass(frozen=True)
class Dump:
    """The lines of one or more dump files that share a schema.

    An empty ``quote`` disables quoting. ``header`` is the raw header line and defaults to
    ``columns`` joined by tabs.
    """

    lines: DataFrame
    columns: Sequence[str]
    quote: str = '"'
    header: str | None = None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        columns: Sequence[str] | None = None,
        quote: str | None = None,
    ) -> "Dump":
        """Open dump files, raising :class:`LayoutError` if any has a different schema.

        Without ``columns``, all files must have the same header, which supplies the column names.
        With ``columns``, a file may also have no header, a truncated header, or one with extra
        trailing fields. ``quote`` defaults to the setting ``spark.starsift.dumpQuote``.
        """
        quote = _checked(settings.get_dump_quote(spark) if quote is None else quote)
        lines_df = read_lines(spark, path)
        if columns is None:
            return cls.under(
                _get_common_header(read_first_lines(lines_df, path), path),
                lines_df,
                quote,
            )
        for first_line in read_first_lines(lines_df, path):
            if _is_mismatched_header(first_line.line, columns, quote):
                raise LayoutError(first_line, "\t".join(columns))
        return cls(lines_df, columns, quote)

    @classmethod
    def under(cls, header: str, lines_df: DataFrame, quote: str) -> "Dump":
        """Create a dump from ``lines_df``, with column names parsed from ``header``."""
        return cls(
            lines_df,
            normalize_header_names(_parse_header(header, quote)),
            quote,
            header,
        )

    def records(self) -> DataFrame:
        """Return every ``line`` that is neither empty nor identical to the header."""
        return self.lines.filter(
            ~col("line").isin("", self.header or "\t".join(self.columns))
        )

    def rows(self, **extra: Column) -> DataFrame:
        """Parse records into string columns, followed by any ``extra`` expressions over ``line``.

        Ragged records are kept: missing and empty fields are null and surplus fields are dropped.
        """
        field_exprs = (
            f"nullif(get(_fields, {index}), '')" for index in range(len(self.columns))
        )
        fields = split_fields(col("line"), self.quote)
        split_df = self.records().withColumns({"_fields": fields, **extra})
        return split_df.selectExpr(*field_exprs, *extra).toDF(*self.columns, *extra)

    def is_overlong(self) -> Column:
        """Return whether ``line`` has more fields than the header, including empty fields."""
        return array_size(split_fields(col("line"), self.quote)) > len(self.columns)


def read_dumps_by_name(
    spark: SparkSession, path: str, quote: str | None = None
) -> DataFrame:
    """Read dump files with different schemas, each using its own header, and union them by name.

    Columns are ordered by first appearance, with files sorted by name. Columns missing from a file
    are null in its rows. Every file is still read only once.
    """
    quote = _checked(settings.get_dump_quote(spark) if quote is None else quote)
    lines_df = read_lines(spark, path)
    files_by_header = {}
    for first_line in read_first_lines(lines_df, path):
        files_by_header.setdefault(first_line.line, []).append(first_line)
    if not files_by_header:
        raise ValueError(f"no header line in {path}")
    dumps = (
        Dump.under(header, filter_lines_by_file(lines_df, group), quote)
        for header, group in files_by_header.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), map(Dump.rows, dumps)
    )


def read_reviews(spark: SparkSession, path: str, quote: str | None = None) -> DataFrame:
    """Read reviews from a Parquet table or dump files, detecting the format at ``path``.

    Columns are resolved by name and extra columns pass through. Dump columns are returned as
    strings for both formats, so a typed table and its source files give the same results.
    """
    if not is_parquet(spark, path):
        return Dump.open(spark, path, quote=quote).rows()
    df = spark.read.parquet(path)
    columns_to_cast = [
        name for name, dtype in df.dtypes if name in DUMP_COLUMNS and dtype != "string"
    ]
    return df.withColumns({name: col(name).cast("string") for name in columns_to_cast})


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether the files at ``path`` are Parquet, based on one file's magic bytes."""
    input_files = files.first_input_files(spark.read.text(path), 1)
    return bool(input_files) and files.read_head(spark, input_files[0], 4) == b"PAR1"


def extract_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return each ``file_name`` with its first non-empty line as ``header``.

    Expects the output of :func:`read_file_lines`.
    """
    by_file = lines_df.filter(col("line") != "").groupBy(col("file_name").alias("key"))
    # Adding mode makes Spark use hash aggregation. With min_by alone it would sort all lines.
    file_name = mode("file_name").alias("file_name")
    header = min_by("line", "place").alias("header")
    return by_file.agg(file_name, header).drop("key")


def split_fields(line: Column, quote: str) -> Column:
    """Split a line into fields. Spark's CSV reader cannot count fields and fails on wide rows."""
    plain_fields = split(line, "\t", -1)
    if not _checked(quote):
        return plain_fields
    quote_pattern = rf"\x{{{ord(quote):x}}}"
    # Matches the text after an opening quote, including tabs, up to the next unescaped quote.
    content_pattern = (
        rf"[^{quote_pattern}\\]*+(?:\\[{quote_pattern}\\]?+[^{quote_pattern}\\]*+)*+"
    )

    def unquote(field: Column) -> Column:
        """Unquote and unescape a fully quoted or unterminated field; leave others unchanged."""
        quoted_pattern = rf"\A{quote_pattern}({content_pattern}){quote_pattern}?\z"
        text = regexp_replace(
            regexp_extract(field, quoted_pattern, 1), rf"\\([{quote_pattern}\\])", "$1"
        )
        return when(field.rlike(quoted_pattern), text).otherwise(field)

    # Matches a tab and the field after it. Text after a closing quote is part of the same field.
    field_pattern = rf"\t((?:{quote_pattern}{content_pattern}{quote_pattern}?)?[^\t]*+)"
    raw_fields = regexp_extract_all(concat(lit("\t"), line), lit(field_pattern), 1)
    return when(line.contains(quote), transform(raw_fields, unquote)).otherwise(
        plain_fields
    )


def _checked(quote: str) -> str:
    if len(quote) > 1 or quote in ("\t", "\\"):
        raise ValueError(f"not a usable quote character: {quote!r}")
    return quote


def _parse_header(header: str, quote: str) -> list[str]:
    if not quote or quote not in header:
        return header.split("\t")
    return next(csv.reader([header], delimiter="\t", quotechar=quote))


def _get_common_header(first_lines: Iterator[FirstLine], path: str) -> str:
    expected = next(first_lines, None)
    if expected is None:
        raise ValueError(f"no header line in {path}")
    for first_line in first_lines:
        if first_line.line != expected.line:
            raise LayoutError(first_line, expected.line)
    return expected.line


def _is_mismatched_header(line: str, columns: Sequence[str], quote: str) -> bool:
    """Return whether a line has two or more column names but does not align with the header."""
    header = "\t".join(columns)
    if header.startswith(line.rstrip("\t")) or line.startswith(f"{header}\t"):
        return False
    fields = {field.strip(f" {quote}").lower() for field in line.split("\t")}
    return sum(name.lower() in fields for name in columns) >= 2
