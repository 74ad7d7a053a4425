"""Jobs that read raw review dump files.

``columns`` lists a dump's field names and defaults to the files' header line. A file with a
mismatched header is rejected before anything is written; malformed data lines never fail a job.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from starsift import settings
from starsift.functions.names import make_unique_name
from starsift.operators.concurrency import run_concurrently
from starsift.plans import cleaning, dump_audit, profiling, statistics
from starsift.sources import files
from starsift.sources.dumps import Dump, is_parquet, read_dumps_by_name
from starsift.sources.lines import read_file_lines, write_lines
from starsift.sources.scratch import materialize, store

_log = logging.getLogger(__name__)


def load_dump(
    spark: SparkSession,
    source: str,
    output: str,
    columns: Sequence[str] | None = None,
    align: bool = False,
) -> DataFrame:
    """Load dump files into a Parquet table of string columns, keeping ragged rows.

    With ``align``, files may have different schemas: each is parsed using its own header, and the
    results are unioned by column name.
    """
    if align and columns is not None:
        raise ValueError("aligned files take their columns from their headers")
    df = (
        read_dumps_by_name(spark, source)
        if align
        else Dump.open(spark, source, columns).rows()
    )
    return store(df, output)


def audit_dump(
    spark: SparkSession, source: str, output: str, quote: str | None = None
) -> DataFrame:
    """Validate each dump file against its own header, with quoting enabled and disabled.

    Writes lines with too few or too many fields, unchanged, to ``ragged``, and the number of lines
    per outcome to ``counts``.
    """
    quote = settings.get_dump_quote(spark) if quote is None else quote
    classified = dump_audit.classify_lines(read_file_lines(spark, source), quote)
    classified.filter(col("outcome").isin(*dump_audit.RAGGED_OUTCOMES)).write.parquet(
        f"{output}/ragged"
    )
    counts = classified.groupBy("file_name", "quoting", "outcome").agg(
        count("*").alias("n_lines")
    )
    return store(counts, f"{output}/counts")


def preview(
    spark: SparkSession,
    source: str,
    output: str,
    k: int = 20,
    order: Sequence[str] = (),
) -> DataFrame:
    """Write the first rows of a dump or any Parquet table, in the given sort order.

    Row numbers go in a leading ``rank`` column, or ``_rank`` if that name is already in use.
    """
    is_table = is_parquet(spark, source)
    df = spark.read.parquet(source) if is_table else Dump.open(spark, source).rows()
    return store(profiling.first_rows(df, k, order), output)


def profile_dump(
    spark: SparkSession,
    source: str,
    output: str,
    columns: Sequence[str] | None = None,
    preview_rows: int = 5,
) -> DataFrame:
    """Infer a dump's column types, skipping lines with too many fields.

    Writes the ``profile``, the typed ``table``, a ``preview`` of a few rows, and the ``skipped``
    lines, unchanged, as text. A header line with an extra tab is skipped like any other line.
    """
    dump = Dump.open(spark, source, columns)
    overlong_col, line_col = (
        make_unique_name(name, dump.columns) for name in ("overlong", "skipped_line")
    )
    extra_cols = {
        overlong_col: dump.is_overlong(),
        line_col: when(dump.is_overlong(), col("line")),
    }
    records = materialize(dump.rows(**extra_cols))
    profile, _ = run_concurrently(
        spark,
        lambda: store(
            profiling.profile_columns(records.drop(line_col), overlong_col),
            f"{output}/profile",
        ),
        lambda: write_lines(
            records.filter(overlong_col).select(line_col).toDF("line"),
            f"{output}/skipped",
        ),
    )
    valid_records = records.filter(~col(overlong_col)).drop(overlong_col, line_col)
    table = store(
        profiling.with_inferred_types(valid_records, profile), f"{output}/table"
    )
    table.limit(preview_rows).write.json(f"{output}/preview", ignoreNullFields=False)
    return profile


def run_batch(
    spark: SparkSession, source: str, output: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Load, clean and summarize a dump, comparing the statistics before and after cleaning.

    Writes ``loaded``, ``cleaned`` and ``statistics``. Each is published only once complete, and
    a rerun with the same ``output`` resumes after the last completed stage.
    """

    def run_stage(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        path = f"{output}/{name}"
        if files.exists(spark, path):
            _log.info("%s is already finished", path)
        else:
            files.publish(compute(), path)
        return spark.read.parquet(path)

    loaded = run_stage("loaded", lambda: Dump.open(spark, source, columns).rows())
    cleaned = run_stage("cleaned", lambda: cleaning.clean_reviews(loaded))
    return run_stage(
        "statistics",
        lambda: _summarize_stage("loaded", loaded).unionByName(
            _summarize_stage("cleaned", cleaned)
        ),
    )


def _summarize_stage(stage: str, reviews: DataFrame) -> DataFrame:
    summary = statistics.summarize_group_sizes(
        statistics.compute_group_sizes(reviews)
    ).drop("positional_median")
    return summary.select(lit(stage).alias("stage"), "*")
