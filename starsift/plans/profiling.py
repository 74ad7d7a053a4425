"""Table profiling: row previews and full-scan column type inference."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc_nulls_last,
    inline,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from starsift.functions.names import named, make_unique_name
from starsift.functions.parsing import is_decimal, is_integer
from starsift.operators.ranking import top_k

_DESCENDING_SUFFIX = ":desc"


def profile_columns(df: DataFrame, skip_col: str | None = None) -> DataFrame:
    """Return one row per string column with its position, null count and narrowest inferred type.

    The type is ``bigint``, ``double`` or ``string``. Each row also includes the table's row and
    column counts. If ``skip_col`` names a boolean column, the rows it flags are excluded from the
    profile and counted only in ``n_skipped``.
    """
    is_included = ~named(skip_col) if skip_col else lit(True)
    profiles = []
    for position, name in enumerate(
        (name for name in df.columns if name != skip_col), start=1
    ):
        value = when(is_included, named(name))
        inferred_type = (
            when(count(value) == 0, "string")
            .when(count_if(is_integer(value)) == count(value), "bigint")
            .when(count_if(is_decimal(value)) == count(value), "double")
            .otherwise("string")
        )
        profiles.append(
            struct(
                lit(name).alias("column_name"),
                lit(position).alias("position"),
                inferred_type.alias("inferred_type"),
                (count_if(is_included) - count(value)).alias("n_nulls"),
            )
        )
    summary = df.agg(
        array(*profiles).alias("profiles"),
        count_if(is_included).alias("n_rows"),
        count_if(~is_included).alias("n_skipped"),
    )
    n_columns = lit(len(profiles)).alias("n_columns")
    return summary.select(inline("profiles"), "n_rows", "n_skipped", n_columns)


def with_inferred_types(df: DataFrame, profile: DataFrame) -> DataFrame:
    """Cast each column to the type inferred by :func:`profile_columns`."""
    dtypes = dict(profile.select("column_name", "inferred_type").collect())
    return df.select(
        *(named(name).cast(dtypes[name]).alias(name) for name in df.columns)
    )


def first_rows(df: DataFrame, n: int = 20, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` rows of any DataFrame, with a ``rank`` column prepended.

    If ``rank`` already exists, the new column is ``_rank``, and so on. ``order_by`` lists columns
    or struct fields, each as ``name`` or ``name:desc``. Nulls sort last, and ties are broken by
    all columns from left to right. Maps and variants are compared as JSON strings.
    """
    sort_keys = [_parse_sort_key(df, key) for key in (*order_by, *df.columns)]
    # Pack the input columns into a struct to avoid name collisions with the sort keys and rank.
    packed = df.select(
        struct(*map(named, df.columns)), *(value for value, _ in sort_keys)
    )
    key_names = [f"key_{index}" for index in range(len(sort_keys))]
    sort_order = [
        desc_nulls_last(name) if is_descending else asc_nulls_last(name)
        for name, (_, is_descending) in zip(key_names, sort_keys)
    ]
    ranked = top_k(packed.toDF("row", *key_names), sort_order, n)
    return ranked.select(
        col("rank").alias(make_unique_name("rank", df.columns)), "row.*"
    )


def _parse_sort_key(df: DataFrame, key: str) -> tuple[Column, bool]:
    """Return the sort expression for ``key`` and whether the order is descending."""
    is_descending = key.endswith(_DESCENDING_SUFFIX) and key not in df.columns
    name = key.removesuffix(_DESCENDING_SUFFIX) if is_descending else key
    value = named(name) if name in df.columns else col(name)
    field = df.schema[name] if name in df.columns else df.select(value).schema[0]
    return value if _is_orderable(field.dataType) else to_json(value), is_descending


def _is_orderable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_orderable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_orderable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)
