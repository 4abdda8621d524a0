"""Projections for expensive columns that are used in downstream filters."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from quarterwatch.functions.cells import quote_identifier


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but prevent predicate pushdown from recomputing them.

    Spark pushes a filter below a projection by copying the projected expressions into it. Filters on
    generator output are not pushed down, so the columns are emitted through a one-element ``inline``.
    Filters on all other columns are still pushed down to the scan.
    """
    passthrough_cols = [
        quote_identifier(name) for name in df.columns if name not in columns
    ]
    computed = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(
        *(["*"] if len(passthrough_cols) == len(df.columns) else passthrough_cols),
        inline(array(computed))
    )
