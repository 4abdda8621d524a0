import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quarterwatch.llm import tokens
from quarterwatch.llm.steps import prepare_for_python_udf

FRAGMENTS = [
    *" \n\t\r \u0085 　᠎.,'|<>-09aZéà漢😀",
    "  ",
    "the",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return tokens._CachingTokenizer(vocabulary, np.dtype("<u2"))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(encoder, encode, texts):
    ids, offsets = encoder.by_pieces(pa.array(texts))
    assert [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])] == [
        encode(text) for text in texts
    ]


def test_full_cache_does_not_change_token_ids(vocabulary, encode, corpus, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED", 500)
    monkeypatch.setattr(tokens, "BATCH_BYTES", 10_000)
    texts = [text for _, text, _ in corpus[1:40]]
    batch = pa.record_batch({"doc_id": np.arange(len(texts)), "text": texts})
    id_batches = [
        ids
        for _, ids, _ in tokens.tokenize([batch[:7], batch[7:]], vocabulary, end_id=1)
    ]
    assert len(id_batches) > 3
    assert np.concatenate(id_batches).tolist() == [
        token_id for text in texts for token_id in [*encode(text), 1]
    ]


def test_non_byte_level_tokenizer_encodes_full_text():
    vocabulary = tokens.Vocabulary.load("word_bpe_49k.json")
    batch = pa.record_batch({"doc_id": [1], "text": ["Some  Words, twice."]})
    [(_, ids, _)] = tokens.tokenize([batch], vocabulary, end_id=70_000)
    expected = Tokenizer.from_str(vocabulary.definition).encode(
        "Some  Words, twice.", add_special_tokens=False
    )
    assert not vocabulary.is_byte_level and ids.tolist() == [*expected.ids, 70_000]


def test_arrow_batch_size_is_reduced_unless_user_configured(spark, settings):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    prepare_for_python_udf(spark.range(1))
    assert spark.conf.get(config_key) == "4m"
    settings({config_key: "9m"})
    prepare_for_python_udf(spark.range(1))
    assert spark.conf.get(config_key) == "9m"
