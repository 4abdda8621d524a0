"""Production settings for the training corpus, shared by the queries and the pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32

from quarterwatch.llm.attention import AttentionModel
from quarterwatch.llm.corpus import is_held_out
from quarterwatch.llm.mixing import Mixture, cyclic_weights
from quarterwatch.llm.packing import pack_documents
from quarterwatch.llm.quality_classifier import fit_quality_model
from quarterwatch.llm.tokens import Vocabulary

QUALITY_FOLDS = 5
MIN_QUALITY_SCORE = 0.3
LANGUAGE_MODEL_FOLDS = 10

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
MIN_PASSAGE_BYTES = 100

MIXTURE = Mixture(cyclic_weights([3, 1, 2]), budget_share=1.5, max_epochs=2)

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
PACKED_END_ID = 1
STORED_END_ID = 0


def train_quality_model(docs: DataFrame, labels: DataFrame) -> AttentionModel:
    """Train the quality classifier, excluding the labels of the held-out fold."""
    return fit_quality_model(docs, labels.filter(~is_held_out(QUALITY_FOLDS)))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences and return one row per chunk, with a checksum in place of its token ids."""
    chunks = pack_documents(
        docs, Vocabulary.load(TOKENIZER_FILE), PACKED_END_ID, SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
