"""Tasks need little memory beside the rows they hold, and leave little behind in their worker."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from quarry.llm import bpe, near_duplicates, ngram_join


def peak_mb(work) -> float:
    """What Python and numpy held at most while ``work`` ran."""
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_shingle_sets_are_built_in_small_pieces():
    words = np.random.default_rng(3).integers(0, 100_000, (2_000, 600)).astype(str)
    texts = pa.array([" ".join(row) for row in words])
    ids = pa.array(np.arange(len(texts)))
    batch = pa.record_batch([ids, texts, ids], names=["doc_id", "text", "key"])
    everything = SimpleNamespace(value=np.full(16, 2**64 - 1, np.uint64))
    sets = []
    assert peak_mb(lambda: sets.extend(b.num_rows for b in near_duplicates._sets_of(everything, 5)(iter([batch])))) < 80
    assert sum(sets) == len(texts)


def test_shared_signatures_are_found_without_wide_copies():
    n = 1_000_000
    signature = np.arange(n, dtype=np.uint32)
    signature[-1] = 0  # the only one that two documents have
    docs = np.arange(n // 100)
    block = (5, 5, docs.tobytes(), np.zeros(len(docs), np.int32).tobytes(), np.full(len(docs), 100, np.int32).tobytes(), signature.tobytes())
    types = [pa.int32() if t == "int" else pa.binary() for t in ngram_join._BLOCK.values()]
    table = pa.table([pa.array([v], t) for v, t in zip(block, types)], names=list(ngram_join._BLOCK))
    found = []
    # Less than 32 bytes for each signature.
    assert peak_mb(lambda: found.append(ngram_join._shared(table))) < 32
    assert found[0].column("node").to_pylist() == [0, len(docs) - 1]


def test_few_words_are_remembered_between_batches():
    tokenizer = bpe.Tokenizer(bpe.read_vocabulary())
    texts = pa.array([" ".join(f"{chr(97 + n % 26)}{n:x}" for n in range(k, k + 1_000)) for k in range(0, 60_000, 1_000)])
    tokens = tokenizer.encode_all(texts)
    assert max(map(len, (tokenizer.words, tokenizer.table, tokenizer.lifetime))) <= bpe.KEPT
    assert tokenizer.encode_all(texts) == tokens
