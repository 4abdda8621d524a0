"""Small test corpora and helpers. All texts are synthetic."""

import hashlib
import random
import re
import zlib
from string import ascii_lowercase, ascii_uppercase

import numpy as np

from tests.rows import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "score size copies kept count words fingerprint chunk block key row spans start held_out _salt a.b".split()

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_text(seed: int, word_count: int, vocabulary: int = 2000) -> str:
    """Generate sentences of synthetic words with occasional line breaks."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ré vo zü pi an or el".split()

    def make_word(word_id: int) -> str:
        return syllables[word_id % 13] + (
            make_word(word_id // 13) if word_id >= 13 else ""
        )

    separators = [" "] * 12 + [". ", ", ", ".\n"]
    return "".join(
        make_word(int(vocabulary ** rng.random())) + rng.choice(separators)
        for _ in range(word_count)
    ).rstrip()


LONG_TEXT = generate_text(99, 60_000, vocabulary=50_000)
# Rows with unique, non-null IDs and edge-case texts or sources.
EDGE_CASE_TEXTS = [
    (900, None, "a"),
    (901, "", None),
    (902, " \t\r\n\v\f ", "b"),
    (903, "one", "b"),
    (904, "Two WORDS", ""),
    (905, "É İ ẞ no break 　 wide line \u0085 😀 漢字 \x00nul \x1c", "é"),
    (906, "it's  they'll've\n\n\n  a<|endoftext|>b <|endoftext|> ... !!! \n", "😀"),
    (907, "la " * 300, "￿"),
    (908, "x" * 5000, "a"),
    (909, "same line\nsame line\r\n \n \nsame line\n#*$%&|<>", "a"),
    (-910, LONG_TEXT, "a"),
    (2**40, generate_text(7, 80), "b"),
    (912, generate_text(7, 80), None),
    *(
        (913 + trimmed_words, generate_text(8, 400 - trimmed_words), "b")
        for trimmed_words in range(6)
    ),
]
# A duplicate row, two different texts sharing an ID, and rows with null IDs.
EDGE_CASE_IDS = [
    (1, generate_text(1, 60), "a"),
    (1, generate_text(1, 60), "a"),
    (2, "a " + generate_text(2, 60), "a"),
    (2, "b " + generate_text(3, 60), "b"),
    (None, generate_text(4, 60), "b"),
    (None, None, None),
]


def make_documents_df(spark, rows, num_partitions: int = 3):
    """Build a documents DataFrame with extra columns to test for column name collisions."""
    extra_cols = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return (
        make_df(spark, DOCUMENT_SCHEMA, rows)
        .repartition(num_partitions)
        .selectExpr("*", *extra_cols)
    )


def make_document_rows(texts) -> list[tuple]:
    return [(doc_id, text, "a") for doc_id, text in enumerate(texts)]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return words((text or "").translate(_LOWER))


def is_held_out(doc_id: int | None, num_folds: int) -> bool:
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % num_folds == 0


def sha256(text: str | None) -> str:
    return hashlib.sha256((text or "").encode()).hexdigest()


def pack_ids(token_ids) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, matching ``collect_sorted_tuples``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
