"""Shared helpers for corpus operators: text normalization, tokenization, row keys and holdout splits."""

import logging
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sha2,
    size,
    spark_partition_id,
    struct,
    to_json,
    translate,
    xxhash64,
)

from quarterwatch.functions.cells import quote_identifier
from quarterwatch.llm.steps import stored
from quarterwatch.session import task_count

log = logging.getLogger(__name__)


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def word_count(text: Column) -> Column:
    return size(split_words(text)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def is_held_out(num_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the row to fold 0. Rows with a null ID are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(True))


def with_row_key(docs_df: DataFrame, missing_first: bool = False) -> DataFrame:
    """Return a unique ``key`` in ID order, along with ``doc_id``, ``text`` and the full ``row`` as a struct.

    Unique IDs are used as keys directly, at the cost of one scan of that column. If any ID is null or
    duplicated, the rows are sorted, assigned surrogate keys and persisted. Null IDs sort last (first
    with ``missing_first``), and rows that share an ID are ordered by the SHA-256 of their text.
    """
    keyed_df = docs_df.select(
        col("doc_id").cast("long").alias("key"),
        struct(*map(quote_identifier, docs_df.columns)).alias("row"),
    )
    if not keyed_df.groupBy("key").count().filter("count > 1 OR key IS NULL").isEmpty():
        log.warning(
            "Some rows have no doc_id or repeat one; sorting the corpus to tell them apart"
        )
        keyed_df = stored(_assign_surrogate_keys(keyed_df, missing_first))
    return keyed_df.select("key", "row.doc_id", "row.text", "row")


def drop_by_keys(keyed_df: DataFrame, drop_keys_df: DataFrame) -> DataFrame:
    """Anti-join the output of ``with_row_key`` with ``drop_keys_df`` on ``key`` and restore the original columns."""
    return (
        keyed_df.select("key", "row")
        .join(drop_keys_df, "key", "left_anti")
        .select("row.*")
    )


def _assign_surrogate_keys(keyed_df: DataFrame, missing_first: bool) -> DataFrame:
    """Assign ordered surrogate keys, breaking ties by input partition ID to limit skew from duplicate rows."""
    sort_key = struct(
        isnull("key") != missing_first,
        "key",
        sha2(text_or_empty("row.text"), 256),
        xxhash64(to_json("row")),
        spark_partition_id(),
    )
    partitioned_df = keyed_df.withColumn("place", sort_key).repartitionByRange(
        task_count(keyed_df), "place"
    )
    return partitioned_df.sortWithinPartitions("place").select(
        monotonically_increasing_id().alias("key"), "row"
    )
