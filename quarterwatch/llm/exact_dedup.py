"""Exact deduplication by content-defined chunking, using only built-in DataFrame functions.

Texts are split at content-defined boundaries, and identical chunks share an ID verified against their
bytes. Two texts are equal if and only if their manifests (ordered chunk IDs, in the ``recipe`` column)
match. Each task shuffles each distinct chunk once; later shuffles carry only manifests, at 12 bytes per chunk.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from quarterwatch.llm.corpus import with_row_key, text_or_empty, drop_by_keys
from quarterwatch.llm.steps import salted_join, stored
from quarterwatch.session import temporary_folder, repartition_small_input

# Chunk boundaries fall between clauses. A clause is up to 512 characters plus any terminating period or newline.
_CLAUSE_PATTERN = r"[^.\n]{1,512}+[.\n]?|[.\n]"
MAX_CHUNK_CLAUSES = 256


def group_exact_duplicates(
    docs_df: DataFrame,
    chunk_bytes: int = 2048,
    digest_bits: int = 64,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, the ``keep`` columns, ``keep_id`` (max ID with the same text), ``group_size`` and ``kept``.

    Full texts are compared without normalization, treating null as empty. The result does not depend on
    ``chunk_bytes`` (the mean chunk size) or ``digest_bits``. Every row is counted, including duplicate rows
    and those with a null ID. Exactly one row per text is marked as kept, preferring non-null IDs. Other
    columns are ignored, and empty input returns no rows.
    """
    keyed_df = with_row_key(docs_df.select("doc_id", "text", *keep), missing_first=True)
    groups_df = _group_by_text(
        keyed_df.withColumn("row", col("row").dropFields("text")),
        chunk_bytes,
        digest_bits,
    )
    return groups_df.select("row.*", "keep_id", "group_size", "kept")


def drop_exact_duplicates(docs_df: DataFrame, chunk_bytes: int = 2048) -> DataFrame:
    """Deduplicate by text, returning the rows that ``group_exact_duplicates`` keeps with all their columns."""
    keyed_df = with_row_key(docs_df, missing_first=True)
    return drop_by_keys(
        keyed_df,
        stored(
            _group_by_text(keyed_df.drop("row"), chunk_bytes)
            .filter("NOT kept")
            .select("key")
        ),
    )


def content_defined_chunks(
    docs_df: DataFrame, chunk_bytes: int = 2048, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Split texts losslessly into rows of the ``keep`` columns, ``place`` and ``chunk``. Empty text yields one chunk.

    A clause ends a chunk if its hash modulo ``chunk_bytes`` is less than its byte length. Boundaries thus
    occur about every ``chunk_bytes`` bytes, and a shared passage is split the same way at any offset.
    """
    is_boundary_sql = f"pmod(xxhash64(clauses[at - 1]), {chunk_bytes}) < octet_length(clauses[at - 1])"
    boundaries_sql = f"""array_append(
        filter(sequence(0, greatest(size(clauses) - 1, 0)), at -> IF(at = 0, true, {is_boundary_sql})), size(clauses))"""
    chunks_sql = f"""flatten(transform(sequence(1, size(cuts) - 1), cut -> transform(
        sequence(cuts[cut - 1], greatest(cuts[cut] - 1, 0), {MAX_CHUNK_CLAUSES}),
        at -> array_join(slice(clauses, at + 1, least({MAX_CHUNK_CLAUSES}, cuts[cut] - at)), ''))))"""
    return (
        docs_df.select(
            *keep,
            regexp_extract_all(text_or_empty(), lit(_CLAUSE_PATTERN), 0).alias(
                "clauses"
            ),
        )
        .withColumn("cuts", expr(boundaries_sql))
        .select(*keep, posexplode_outer(expr(chunks_sql)).alias("place", "chunk"))
    )


def _group_by_text(
    keyed_df: DataFrame, chunk_bytes: int, digest_bits: int = 64
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to keyed rows and drop the ``text`` column."""
    manifests_df = _build_chunk_manifests(
        repartition_small_input(keyed_df), chunk_bytes, digest_bits
    )
    groups_df = manifests_df.groupBy("recipe").agg(
        F.max("key").alias("keep_key"),
        F.max("doc_id").alias("keep_id"),
        count("*").alias("group_size"),
    )
    return salted_join(manifests_df, groups_df, "recipe", "key").withColumn(
        "kept", col("key") == col("keep_key")
    )


def _build_chunk_manifests(
    keyed_df: DataFrame, chunk_bytes: int, digest_bits: int
) -> DataFrame:
    """Build each row's list of chunk IDs. An ID is a digest plus a variant index that resolves hash collisions."""
    digest = shiftrightunsigned(xxhash64("chunk"), 64 - digest_bits)
    passthrough_cols = keyed_df.drop("text").columns
    chunks_df = content_defined_chunks(
        keyed_df, chunk_bytes, passthrough_cols
    ).withColumn("digest", digest)
    collisions_df = (
        chunks_df.groupBy("digest")
        .agg(collect_set("chunk").alias("contents"))
        .filter("size(contents) > 1")
        .select("digest", posexplode(sort_array("contents")).alias("variant", "chunk"))
    )
    with temporary_folder(keyed_df.sparkSession) as temp_dir:
        # Persist the few collisions so that Spark knows their size and can broadcast them if small enough.
        verified_df = chunks_df.join(
            stored(collisions_df, temp_dir), ["digest", "chunk"], "left"
        )
        chunk_id = expr(
            "unhex(lpad(hex(digest), 16, '0') || lpad(hex(coalesce(variant, 0)), 8, '0'))"
        )
        sorted_chunks = sort_array(
            collect_list(struct("place", chunk_id.alias("identifier")))
        )
        return stored(
            verified_df.groupBy(*passthrough_cols).agg(
                sorted_chunks["identifier"].alias("recipe")
            )
        )
