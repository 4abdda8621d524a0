import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from quarterwatch.llm.recipe import TOKENIZER_FILE
from quarterwatch.llm.tokens import Vocabulary
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS
from tests.rows import make_arrow_table


@pytest.fixture(scope="session")
def corpus_dir(data_root, tmp_path_factory):
    """Write the smallest corpus plus the edge-case texts to a temporary directory."""
    output_dir = tmp_path_factory.mktemp("corpus")
    tables = [
        pq.read_table(data_root / "sf0.001/documents.parquet"),
        make_arrow_table(DOCUMENT_SCHEMA, EDGE_CASE_TEXTS),
    ]
    pq.write_table(
        pa.concat_tables(tables, promote_options="permissive"),
        output_dir / "documents.parquet",
    )
    for name in ("labels.parquet", "pages.parquet"):
        shutil.copyfile(data_root / "sf0.001" / name, output_dir / name)
    return str(output_dir)


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the test corpus as (doc_id, text, source) tuples in ascending order."""
    table = pq.read_table(
        f"{corpus_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return sorted(zip(*table.to_pydict().values()))


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that maps a whole text to token IDs using the tokenizers library."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
