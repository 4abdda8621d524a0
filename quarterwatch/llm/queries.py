"""Queries that run the corpus operators with production settings on ``documents``, ``labels`` and ``pages``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2

from quarterwatch.llm import recipe
from quarterwatch.llm.corpus import is_held_out, text_or_empty, word_count
from quarterwatch.llm.exact_dedup import group_exact_duplicates
from quarterwatch.llm.html_text import with_main_text
from quarterwatch.llm.mixing import plan_mix
from quarterwatch.llm.quality_classifier import with_quality_score
from quarterwatch.llm.quality_rules import apply_quality_rules
from quarterwatch.llm.simhash import group_by_simhash
from quarterwatch.llm.steps import stored
from quarterwatch.llm.suffix_dedup import remove_repeated_passages
from quarterwatch.llm.suffix_tree import score_with_suffix_tree
from quarterwatch.llm.token_store import read_token_store, write_token_store
from quarterwatch.llm.tokens import Vocabulary
from quarterwatch.session import new_scratch_path, repartition_small_input
from quarterwatch.sources.raw_tables import read_table


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = group_by_simhash(
        read_table(spark, data_dir, "documents"),
        recipe.SHINGLE_WORDS,
        recipe.MAX_BIT_DISTANCE,
    )
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the weighted quality rules."""
    scored_df, _ = apply_quality_rules(read_table(spark, data_dir, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_probability"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's target."""
    documents = repartition_small_input(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    )
    doc_sizes = stored(
        documents.select("doc_id", "source", word_count(text_or_empty()).alias("size"))
    )
    mix_plan = plan_mix(doc_sizes, col("size"), recipe.MIXTURE)
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality score and whether its label was held out from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = recipe.train_quality_model(documents, read_table(spark, data_dir, "labels"))
    return with_quality_score(documents, model).select(
        "doc_id",
        is_held_out(recipe.QUALITY_FOLDS).alias("held_out"),
        "score",
        (col("score") >= recipe.MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return recipe.build_packing_manifest(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much duplicate text is removed from each document, and a checksum of the remaining text."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), recipe.MIN_PASSAGE_BYTES
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = with_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree model trained on 90% of the corpus."""
    return score_with_suffix_tree(
        read_table(spark, data_dir, "documents"),
        is_held_out(recipe.LANGUAGE_MODEL_FOLDS),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document in its exact-duplicate group."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "text_sha256", sha2(text_or_empty(), 256)
    )
    groups = group_exact_duplicates(documents, keep=["text_sha256"])
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def stored_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus to a compressed token store, then read it back and return one row per document."""
    store_dir = output_dir or new_scratch_path(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    write_token_store(
        documents,
        store_dir,
        Vocabulary.load(recipe.TOKENIZER_FILE),
        recipe.STORED_END_ID,
    )
    return read_token_store(spark, store_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )
