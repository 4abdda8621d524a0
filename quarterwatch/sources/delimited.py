"""Parse tab-separated files using each file's own header.

Spark's CSV reader applies one header to all files by position, which misreads any file whose
columns were reordered. Here a *sheet* is a row with a file's ``header`` and data ``lines``, and
columns are resolved by name within each sheet.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    explode_outer,
    expr,
    get,
    lit,
    nullif,
    regexp_extract,
    split,
    transform,
    translate,
)

from quarterwatch.functions.cells import strip_whitespace
from quarterwatch.session import BYTES_PER_TASK, compute_task_count
from quarterwatch.sources.landing import list_files, with_text_splits

_HAS_TEXT = r"btrim(line, ' \t') != ''"
# Strip the byte order mark so that it does not become part of the first column name.
_BODY_WITHOUT_BOM = r"IF(startswith(body, '\uFEFF'), substring(body, 2), body)"


def header_names(line: Column) -> Column:
    """Split a header line into trimmed column names, replacing inner spaces with underscores."""
    return transform(
        split(line, "\t"), lambda name: translate(strip_whitespace(name), " ", "_")
    )


def body_header() -> Column:
    """Extract the header names from ``body`` without splitting the whole file. The result is null if all lines are blank."""
    header_line = regexp_extract(
        expr(_BODY_WITHOUT_BOM), r"(?<![^\r\n])[ \t]*+[^\r\n]++", 0
    )
    return header_names(nullif(header_line, lit("")))


def to_sheets(files_df: DataFrame) -> DataFrame:
    """Add ``header`` and data ``lines`` columns parsed from each row's ``body``, skipping blank lines."""
    lines_df = files_df.withColumn(
        "lines",
        expr(rf"filter(split({_BODY_WITHOUT_BOM}, r'[\r\n]+'), line -> {_HAS_TEXT})"),
    )
    return lines_df.withColumns(
        {
            "header": coalesce(header_names(get("lines", 0)), array()),
            "lines": expr("slice(lines, 2, size(lines))"),
        }
    )


def read_sheets(
    spark: SparkSession, raw_folder: str, file_names: Sequence[str]
) -> DataFrame:
    """Read the landed files with the given names as sheets, across all directories."""
    files_df = list_files(spark, raw_folder, file_names)
    (total_bytes,) = files_df.agg(F.sum("bytes")).first()
    return read_file_splits(
        files_df,
        raw_folder,
        compute_task_count(spark, total_bytes or 0, BYTES_PER_TASK),
    )


def read_file_splits(
    files_df: DataFrame, raw_folder: str, num_tasks: int | None = None
) -> DataFrame:
    """Read one sheet per split of the files listed by ``path`` and ``bytes``, so large files are read in parallel."""
    return to_sheets(with_text_splits(files_df, raw_folder, num_tasks)).drop(
        "path", "bytes", "body"
    )


def chunk_sheets(sheets_df: DataFrame, lines_per_chunk: int = 200) -> DataFrame:
    """Split sheets into chunks of bounded size, so they can be stored and read back in large batches."""
    chunk_starts = expr(
        f"explode(sequence(1, greatest(size(lines), 1), {lines_per_chunk}))"
    )
    chunks_df = sheets_df.withColumn("_start", chunk_starts)
    return chunks_df.withColumn(
        "lines", F.slice("lines", "_start", lines_per_chunk)
    ).drop("_start")


def select_cells(
    sheets_df: DataFrame,
    columns: Sequence[str] | Mapping[str, Column],
    keep: Sequence[str] = ("source_url",),
) -> DataFrame:
    """Return one row per data line, with the ``keep`` columns and the requested columns as raw strings.

    ``columns`` lists header names, or maps each output column to an expression for its header name.
    Empty cells, cells past the end of a short line and columns missing from the header are null.
    """
    column_map = (
        columns
        if isinstance(columns, Mapping)
        else {name: lit(name) for name in columns}
    )
    positions = transform(
        array(*column_map.values()),
        lambda name: array_position("header", name).cast("int") - 1,
    )
    return (
        sheets_df.select(*keep, "lines", positions.alias("_positions"))
        # explode_outer prevents Spark from splitting each body a second time to check for an empty array.
        .select(*keep, "_positions", explode_outer("lines").alias("_line"))
        .filter("_line IS NOT NULL")
        .withColumn("_cells", split("_line", "\t"))
        # Extract all cells in one expression to keep the plan small for tables with thousands of columns.
        .select(
            *keep,
            expr(
                "transform(_positions, at -> IF(get(_cells, at) = '', NULL, get(_cells, at))) AS _row"
            ),
        )
        .selectExpr(
            *keep, *(f"_row[{index}] AS _cell" for index in range(len(column_map)))
        )
        .toDF(*keep, *column_map)
    )
