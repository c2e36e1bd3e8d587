"""Tests for the tokenization, hashing and packed-record shuffle shared by word-level operators."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skylattice.llm.corpus import Corpus
from skylattice.llm.frequent import find_frequent_keys
from skylattice.llm.parcels import PARCEL_SCHEMA, RecordType, Shuffle
from skylattice.llm.words import Words, block_slices
from tests.llm.samples import generate_text, create_texts_df, words_of
from tests.support import collect_rows

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab é\t\n\x0c\x00\x1f ", max_size=20), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_word_splitting_hashing_and_joining_match_regex_reference(texts):
    words = Words(pa.array(["cut off", *texts], pa.string())[1:])
    expected_words = [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len({*zip(expected_words, words.hashes())})
        == len({*expected_words})
        == len({*words.hashes()})
    )
    keep_mask = np.array(["a" in word for word in expected_words], bool)
    expected_joined = [
        " ".join(word for word in words_of(text) if "a" in word) for text in texts
    ]
    assert words.joined(keep_mask).to_pylist() == expected_joined
    expected_spaced = [
        re.sub(r"(?a)\S+\s*", lambda m: m[0] * ("a" in m[0]), text or "")
        for text in texts
    ]
    assert words.spaced(keep_mask).to_pylist() == expected_spaced


def test_word_hash_depends_on_every_byte():
    variants = {"x" * size for size in range(1, 70)}
    variants |= {
        word[:i] + "y" + word[i + 1 :] for word in variants for i in range(len(word))
    }
    assert len({*Words(pa.array([" ".join(variants)])).hashes()}) == len(variants)


def test_block_slices_do_not_split_oversized_texts():
    texts = pa.array(["aaa", None, "b" * 50, "cc", "dd"])
    assert list(block_slices(texts, 10)) == [slice(0, 3), slice(3, 5)]


@pytest.mark.parametrize("shuffle", [Shuffle(5, tasks=5), Shuffle(8, tasks=3)])
def test_shuffle_colocates_equal_keys_in_one_bucket(spark, shuffle):
    record_type = RecordType(0, key=np.int16, value=np.int64)

    def pack_batches(batches):
        for batch in batches:
            values = batch["id"].to_numpy()
            yield shuffle.pack(record_type, values % 100, values % 100, values)

    def unpack_bucket(batches):
        keys, values = np.concatenate(
            [record_type.read(batch) for batch in batches], axis=1
        )
        yield pa.record_batch(
            {"key": keys, "value": values, "bucket": 0 * keys + keys.min()}
        )

    packed_df = spark.range(-500, 500, numPartitions=5).mapInArrow(
        pack_batches, PARCEL_SCHEMA
    )
    shuffled_rows = collect_rows(
        shuffle.deliver(packed_df, unpack_bucket, "key long, value long, bucket long")
    )
    assert sorted(row[:2] for row in shuffled_rows) == sorted(
        (n % 100, n) for n in range(-500, 500)
    )
    assert len({(key, bucket) for key, _, bucket in shuffled_rows}) == 100
    assert len({bucket for *_, bucket in shuffled_rows}) == shuffle.buckets


def test_finds_all_frequent_keys_and_excludes_rare_keys(spark, as_if_large):
    rows = [
        (n, generate_text(n, 50, vocabulary=5 if n < 9 else 200)) for n in range(60)
    ]
    corpus = Corpus.of(create_texts_df(spark, rows))
    spacing = 200
    keys, counts = find_frequent_keys(
        corpus, lambda texts, _: Words(texts).hashes(), spacing, 2
    )
    exact_counts = Counter(Words(pa.array([text for _, text in rows])).hashes())
    expected_keys = {
        key for key, count in exact_counts.items() if count >= corpus.bytes / spacing
    }
    assert len(expected_keys) == 5 and expected_keys <= set(keys)
    assert all(
        corpus.bytes / spacing / 2 <= count <= exact_counts[key]
        for key, count in zip(keys, counts)
    )
