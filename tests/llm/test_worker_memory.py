"""Tests that tasks release their memory, since Python workers are reused across stages."""

import multiprocessing
import re
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow as pa

from quarterwatch.llm.arrays import rebatch
from quarterwatch.llm.tokens import tokenize


def make_megabyte_batches(num_batches):
    # Synthetic test data.
    text = " ".join(f"word{i}" for i in range(1000, 2165))
    return (
        pa.record_batch({"doc_id": np.arange(100), "text": [text] * 100})
        for _ in range(num_batches)
    )


def resident_bytes():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        * 1024
    )


def measure_tokenizer_retained_bytes(vocabulary):
    next(make_megabyte_batches(1))
    baseline_bytes = resident_bytes()
    assert (
        sum(
            len(doc_ids)
            for doc_ids, _, _ in tokenize(
                make_megabyte_batches(12), vocabulary, end_id=1
            )
        )
        == 1200
    )
    return resident_bytes() - baseline_bytes


def test_tokenize_releases_memory(vocabulary):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as executor:
        assert (
            executor.submit(measure_tokenizer_retained_bytes, vocabulary).result()
            < 30 * 2**20
        )


def test_rebatch_does_not_retain_input_batches():
    baseline_bytes = pa.total_allocated_bytes()
    batches = rebatch(make_megabyte_batches(20), "text", 16 * 2**20)
    first_batch = next(batches)
    assert pa.total_allocated_bytes() - baseline_bytes < 1.25 * first_batch.nbytes
    assert len(first_batch) + sum(map(len, batches)) == 2000
