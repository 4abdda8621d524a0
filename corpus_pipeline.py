"""Build packed training sequences from raw documents: quality filter, exact and near dedup, mix and pack.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve the input schema, including extra columns. Null text is treated as
empty, text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from quarterwatch.llm import recipe
from quarterwatch.llm.corpus import text_or_empty, word_count
from quarterwatch.llm.exact_dedup import drop_exact_duplicates
from quarterwatch.llm.mixing import mix_sources
from quarterwatch.llm.quality_classifier import drop_low_quality
from quarterwatch.llm.simhash import drop_near_duplicates
from quarterwatch.llm.steps import stored
from quarterwatch.session import temporary_folder
from quarterwatch.sources.raw_tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on labelled documents and drop low-scoring rows. Keep all rows if no labels exist."""
    model = recipe.train_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, model, recipe.MIN_QUALITY_SCORE)


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the highest id. Ids need not be unique, and null ids rank last."""
    return drop_exact_duplicates(docs)


def deduplicate_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each SimHash cluster. Ids need not be unique, and null ids rank last."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target share of the word count."""
    return mix_sources(docs, word_count(text_or_empty()), recipe.MIXTURE)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences. Upsampled documents are packed once per copy."""
    return recipe.build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", deduplicate_exact),
    ("simhash_near_dedup", deduplicate_near),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet in shared scratch space."""
    *early_stages, last_selection_stage, packing_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    with temporary_folder(spark) as temp_dir:
        for stage in early_stages:
            docs = stored(stage(spark, docs, sf_dir), temp_dir)
        docs = stored(last_selection_stage(spark, docs, sf_dir))
    return packing_stage(spark, docs, sf_dir)
