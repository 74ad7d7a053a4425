"""Detection of ragged dump lines that would be silently padded or truncated on load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    col,
    concat,
    inline,
    lit,
    octet_length,
    sign,
    struct,
    when,
)

from starsift.operators.skew import fits_broadcast, salted_join
from starsift.sources.dumps import extract_file_headers, split_fields
from starsift.sources.scratch import materialize

RAGGED_OUTCOMES = ("short", "long")


def classify_lines(lines: DataFrame, quote: str = '"') -> DataFrame:
    """Classify each line from :func:`read_file_lines` twice, with ``quoting`` on and off.

    The ``outcome`` is 'empty', 'header' if the line equals its file's header, or else 'short',
    'long' or 'whole' depending on whether it has fewer, more or as many fields as that header.
    """
    line, header = col("line"), col("header")

    def classify(quoting: str, quote_char: str) -> Column:
        n_fields, n_expected = (
            array_size(split_fields(text, quote_char)) for text in (line, header)
        )
        length_outcome = lit(["short", "whole", "long"])[
            sign(n_fields - n_expected).cast("int") + 1
        ]
        outcome = (
            when(line == "", "empty")
            .when(line == header, "header")
            .otherwise(length_outcome)
        )
        return struct(lit(quoting).alias("quoting"), outcome.alias("outcome"))

    headers = materialize(extract_file_headers(lines))
    lines = lines.select("file_name", "line")
    if fits_broadcast(headers, 64 + octet_length(concat("file_name", "header"))):
        lines_with_header = lines.join(broadcast(headers), "file_name", "left")
    else:
        lines_with_header = salted_join(lines, headers, ["file_name"], "left")
    outcomes = inline(array(classify("on", quote), classify("off", "")))
    return lines_with_header.select("file_name", outcomes, "line")
