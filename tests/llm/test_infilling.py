"""Tests for fill-in-the-middle (FIM), using a pure Python reference and round trips."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from skylattice.llm.characters import CharacterIndex
from skylattice.llm.infilling import InfillingConfig, fill_in_middle, restored
from skylattice.llm.queries import INFILLING
from tests.llm.samples import (
    check_passthrough_and_collect,
    build_edge_case_texts,
    create_texts_df,
)
from tests.support import assert_same_rows, collect_rows

COLUMNS = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text", "restored"]


def reference_infilling(doc_id, text, config):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if config.unit == "line" else text
    digest = sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    split_hash_a, split_hash_b, sample_hash, order_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if (
        not text
        or any(marker in text for marker in config.markers)
        or sample_hash % 100 >= config.percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    start, end = sorted(
        [split_hash_a % (len(units) + 1), split_hash_b % (len(units) + 1)]
    )
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    parts = [
        marker + part for marker, part in zip(config.markers, (prefix, suffix, middle))
    ]
    form = "spm" if order_hash % 100 < config.spm_percent else "psm"
    output = "".join(parts["psm".index(letter)] for letter in form)
    return doc_id, len(units), form, len(prefix), len(middle), output, text


def assert_matches_reference(spark, rows, config):
    fim_df = fill_in_middle(
        create_texts_df(spark, rows).selectExpr("*", "1 AS form", "'x' AS n"), config
    )
    restored_df = fim_df.withColumn(
        "restored", restored(col("text"), col("form"), config)
    )
    assert_same_rows(
        check_passthrough_and_collect(restored_df, *COLUMNS),
        [reference_infilling(*row, config) for row in rows],
    )


@pytest.mark.parametrize(
    "plan",
    [
        INFILLING,
        InfillingConfig("character", percent=80, spm_percent=30, seed=1),
        InfillingConfig("character", markers=("«", "»", "<|middle|>")),
    ],
)
def test_infilling_matches_reference_and_round_trips(spark, either_way, plan):
    rng = random.Random(0)
    fragments = ["a", "\n", "\n", "\r", "é", "€", "😀", " ", "<", "P>", "<S", "M", ">"]
    random_rows = [
        (n, "".join(rng.choices(fragments, k=n % 14))) for n in range(100, 600)
    ]
    assert_matches_reference(
        spark,
        build_edge_case_texts() + random_rows + [(20, "a <M> b"), (21, "\n\n")],
        plan,
    )


@pytest.mark.parametrize("unit", ["line", "character"])
def test_handles_text_larger_than_block_size(spark, unit):
    rows = [
        (1, "short"),
        (2, "één 😀 line\n" * 400_000),
        (3, "x" * 5_000_000),
        (4, None),
    ]
    assert_matches_reference(spark, rows * 2, InfillingConfig(unit))


def test_handles_empty_texts_and_empty_input(spark):
    assert_matches_reference(spark, [(1, ""), (2, None)], INFILLING)
    assert_matches_reference(spark, [], INFILLING)


def test_invalid_bytes_become_replacement_characters(spark):
    # The text is deliberately not UTF-8.
    fim_df = fill_in_middle(
        spark.sql("SELECT 1 AS doc_id, string(x'61ff0a62') AS text")
    )
    assert collect_rows(fim_df.select("n", restored(fim_df.text, fim_df.form))) == [
        (2, "a�\nb")
    ]


@given(st.text())
def test_index_stores_only_multibyte_characters_and_converts_offsets(text):
    index = CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    char_offsets = np.arange(len(text) + 1)
    byte_offsets = np.array([len(text[:offset].encode()) for offset in char_offsets])
    assert len(index) == sum(not character.isascii() for character in text)
    assert index.to_bytes(char_offsets).tolist() == byte_offsets.tolist()
    assert index.to_characters(byte_offsets).tolist() == char_offsets.tolist()


def test_plan_has_no_shuffle_and_evaluates_udf_once(spark, capsys):
    fill_in_middle(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("cut(") == 1


@pytest.mark.parametrize(
    "wrong",
    [
        {"unit": "word"},
        {"percent": 101},
        {"markers": ("|a|", "b", "c")},
        {"markers": "aab"},
    ],
)
def test_rejects_invalid_config(wrong):
    with pytest.raises(ValueError):
        InfillingConfig(**wrong)
