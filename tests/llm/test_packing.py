"""Tests for sequence packing: tokenizer parity, bin packing against a reference, round trips."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skylattice.llm import queries
from skylattice.llm.bins import BinPlan
from skylattice.llm.packing import chunk_documents, assemble_sequences, pack_chunks
from skylattice.llm.tokens import BlockEncoder
from tests.llm.samples import (
    build_edge_case_tables,
    generate_text,
    create_texts_df,
    tokenizer_path,
)
from tests.support import assert_same_rows, frame, collect_rows

TEXT_FRAGMENTS = [
    *"aZé÷×ßΩж中7 \n\t\r.,'<\x1c\x85  　😀",
    " ",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    max_size=4,
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer(request):
    return Tokenizer.from_file(tokenizer_path(request.param))


def reference_bin_loads(lengths: list[int], capacity: int) -> list[int]:
    large_items = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large_items:
        loads.append(large_items.pop())
        if candidates := [
            length for length in large_items if length + loads[-1] <= capacity
        ]:
            large_items.remove(candidates[-1])
            loads[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if feasible_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(feasible_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def check_contiguous_and_get_loads(placements: list[tuple[int, int, int]]) -> list[int]:
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


@settings(deadline=None, database=None, max_examples=400)
@given(TEXTS_STRATEGY)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    token_ids, offsets = BlockEncoder(tokenizer, {}).encode(
        pa.array(texts, pa.string())
    )
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        expected = tokenizer.encode(text or "", add_special_tokens=False)
        assert token_ids[start:stop].tolist() == expected.ids


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.integers(1, 18), max_size=60))
def test_histogram_bin_plan_matches_per_item_packing(lengths):
    placements = [
        (
            p.first_bin + n // p.per_bin,
            p.first_offset + n % p.per_bin * p.length,
            p.length,
        )
        for p in BinPlan(Counter(lengths), 18).placements
        for n in range(p.items)
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert check_contiguous_and_get_loads(placements) == reference_bin_loads(
        lengths, 18
    )


def test_query_chunks_from_document_end_and_packs_densely(spark, odd_corpus_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = []
    for doc_id, text, *_ in build_edge_case_tables()["documents"]:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for chunk_index, stop in enumerate(reversed(range(len(token_ids), 0, -1024))):
            start = max(stop - 1024, 0)
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    stop - start,
                    zlib.crc32(token_ids[start:stop]),
                )
            )
    chunks = collect_rows(queries.sequence_packing(spark, odd_corpus_dir))
    assert_same_rows([row[:5] for row in chunks], expected)
    loads = check_contiguous_and_get_loads([(row[5], row[6], row[3]) for row in chunks])
    assert loads == reference_bin_loads([row[3] for row in expected], 1024)
    assert len(loads) <= 1.03 * ceil(sum(loads) / 1024)


def test_documents_round_trip_with_skewed_chunk_lengths(spark, as_if_large):
    rows = [(n, generate_text(n, n % 9)) for n in range(40)] + [(None, "the same")] * 60
    chunks_df = chunk_documents(
        create_texts_df(spark, rows), tokenizer_path(), capacity=32, end_id=50256
    )
    tokenizer = Tokenizer.from_file(tokenizer_path())
    actual = []
    for _, length, token_bytes, doc_ids, offsets in collect_rows(
        assemble_sequences(pack_chunks(chunks_df, 32))
    ):
        assert len(token_bytes) == 4 * length <= 4 * 32
        chunks = np.split(np.frombuffer(token_bytes, "<u4"), offsets[1:])
        assert all(chunk[-1] == 50256 for chunk in chunks)
        actual += [
            (doc_id, tokenizer.decode(chunk.tolist()))
            for doc_id, chunk in zip(doc_ids, chunks)
        ]
    assert_same_rows(actual, rows)


@pytest.mark.parametrize("length", [9, None])
def test_rejects_oversized_or_null_chunk_lengths(spark, length):
    with pytest.raises(ValueError):
        pack_chunks(frame(spark, [(length,)], "length int"), capacity=8)
