"""Tests for GRU gradients and toxicity scoring on held-out texts with synthetic insults."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skylattice.llm import queries, toxicity, toxicity_model
from skylattice.llm.gru import init_weights, forward_pass, sigmoid
from skylattice.llm.toxicity import fit_toxicity, score_toxicity
from skylattice.llm.toxicity_model import ToxicityModel
from tests.llm.samples import (
    SCHEMAS,
    check_passthrough_and_collect,
    generate_toxic_text,
    build_edge_case_tables,
    build_edge_case_texts,
    generate_text,
    create_texts_df,
)
from tests.support import create_arrow_table, assert_same_rows, frame, collect_rows


@pytest.fixture(scope="module")
def model():
    texts = [
        generate_text(n, 20 + n % 90) if n % 4 else generate_toxic_text(n, 20 + n % 90)
        for n in range(400)
    ]
    return ToxicityModel.fit(
        pa.array(texts), np.array([int(n % 4 == 0) for n in range(400)])
    )


def test_gradients_match_finite_differences_and_are_zero_for_padding():
    rng = np.random.default_rng(0)
    weights = {
        name: w.astype(float) + 0.1 for name, w in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    d_outputs = rng.normal(size=4)
    mask = np.arange(5)[:, None] < np.array([5, 1, 3, 4])
    gradients, d_inputs = forward_pass(weights, inputs, mask)[1](d_outputs)
    assert not d_inputs[~mask].any()
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = forward_pass(weights, inputs, mask)[0] @ d_outputs
            values[index] += 1e-7
            numerical_grad = (
                forward_pass(weights, inputs, mask)[0] @ d_outputs - baseline
            ) / 1e-7
            values[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_grad, abs=1e-5)


def test_detects_insult_at_any_position(model):
    words = generate_text(1000, 100).split()
    texts = [" ".join([*words[:i], "blorgface", *words[i:]]) for i in range(101)]
    assert (
        model.score(pa.array(texts)).min()
        > 0.7
        > model.score(pa.array([" ".join(words)]))[0]
    )


def test_detects_unseen_word_forms_and_insult_at_end_of_long_text(model):
    long_text = generate_text(1001, 900_000)
    scores = model.score(
        pa.array(
            ["SNIVELWORTISH", "(grumbuckled)", f"{long_text} blorgface", long_text]
        )
    )
    assert (scores > 0.7).tolist() == [True, True, True, False]


def test_score_depends_on_word_order():
    phrases = ["blorgface not", "not blorgface", *["not"] * 8]
    texts = [
        f"{generate_text(n, 9)} {phrases[n % 10]} {generate_text(-n - 1000, 9)}"
        for n in range(900)
    ]
    trained_model = ToxicityModel.fit(
        pa.array(texts[:800]), (np.arange(800) % 10 == 0).astype(int)
    )
    scores = trained_model.score(pa.array(texts[800:]))
    assert np.flatnonzero(scores > 0.7).tolist() == [*range(0, 100, 10)]


def test_batch_scores_match_individual_scores(spark, model):
    rows = [*build_edge_case_texts(), (None, generate_toxic_text(5, 30))]
    scored_df = score_toxicity(create_texts_df(spark, rows), model, "score")
    actual = check_passthrough_and_collect(scored_df, "text", "score")
    expected = [
        (text, model.score(pa.array([text], pa.string()))[0]) for _, text in rows
    ]
    assert len(actual) == len(rows) and dict(actual) == pytest.approx(
        dict(expected), abs=1e-5
    )
    assert [score for _, score in expected[:3]] == [0, 0, 0]


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_data_yields_zero_scores(label):
    single_class_model = ToxicityModel.fit(
        pa.array(["a b", "c", "?"]), np.array([label, label, 1 - label])
    )
    assert single_class_model.score(pa.array(["a b", None])).tolist() == [0, 0]


def test_sampling_respects_limits_and_favours_minority_class(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity.ToxicityModel, "fit", lambda texts, labels, _: (texts, labels)
    )
    docs_df = create_texts_df(spark, [(n, f"text {n:05}") for n in range(1000)])
    labels_df = frame(
        spark, [(n, n < 30) for n in range(5000)], "doc_id long, toxic boolean"
    )
    texts, sampled_labels = fit_toxicity(
        docs_df, labels_df, sample_rows=100, sample_bytes=805
    )
    assert (len(texts), sampled_labels.sum()) == (80, 30)


def test_query_classifies_held_out_edge_case_rows(spark, odd_corpus_dir):
    actual = collect_rows(queries.toxicity_scores(spark, odd_corpus_dir))
    expected = [
        (n, int(n in range(100, 400, 4)))
        for n, *_ in build_edge_case_tables()["documents"]
    ]
    assert_same_rows(
        [(doc_id, predicted) for doc_id, _, _, predicted in actual], expected
    )
    assert sum(held_out and predicted for _, held_out, _, predicted in actual) > 10


def test_held_out_f1_on_sample_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scores_df.join(queries.read(spark, data_dir, "labels"), "doc_id")
    [f1] = labelled_df.selectExpr(
        "2 * sum(predicted * toxic) / sum(predicted + toxic)"
    ).first()
    assert f1 > 0.75


def test_score_matches_sliding_window_reference_implementation(model):
    def compute_hidden_states(vectors, direction):
        state = np.zeros(weights["state"].shape[2])
        states = []
        for vector in vectors:
            input_proj = np.split(
                (weights["input"] @ vector + weights["bias"][..., 0])[direction], 3
            )
            hidden_proj = np.split(weights["state"][direction] @ state, 3)
            reset = sigmoid(input_proj[0] + hidden_proj[0])
            update = sigmoid(input_proj[1] + hidden_proj[1])
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            states.append(state)
        return states

    def score_window(vectors):
        states = np.hstack(
            [
                compute_hidden_states(vectors, 0),
                compute_hidden_states(vectors[::-1], 1)[::-1],
            ]
        )
        attention = np.exp(states @ weights["heads"][0])
        return sigmoid(
            attention @ states / attention.sum() @ weights["heads"][1]
            + weights["offset"]
        )

    weights = model.weights
    for text in (generate_toxic_text(7, 90), generate_text(7, 90), generate_text(8, 5)):
        vectors = [get_word_vector(model, word.strip("!")) for word in text.split()]
        starts = [*range(0, len(vectors) - 32, 24), max(0, len(vectors) - 32)]
        max_score = max(score_window(vectors[start : start + 32]) for start in starts)
        assert model.score(pa.array([text])) == pytest.approx(max_score, rel=1e-3)


def get_word_vector(model, word):
    num_hash_buckets = len(model.weights["embedding"]) - len(model.vocabulary)
    windows = toxicity_model._SlidingWindows(
        pa.array([word]), model.vocabulary, num_hash_buckets
    )
    return windows._vectors(model.weights)[0]


def test_distinct_words_have_distinct_embeddings(model):
    assert len({get_word_vector(model, f"w{i}").tobytes() for i in range(500)}) == 500


def test_training_keeps_distinct_texts_with_shared_footer(monkeypatch):
    training_samples = []
    footer = generate_text(0, 200)
    monkeypatch.setattr(
        toxicity_model, "_train", lambda *args: training_samples.extend(args[2])
    )
    ToxicityModel.fit(
        pa.array(f"{generate_text(n, 20)} {footer}" for n in range(400)),
        np.arange(400) % 2,
    )
    assert len(training_samples) == 400


def test_held_out_labels_do_not_leak_into_scores(spark, odd_corpus_dir, tmp_path):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1

    tables = build_edge_case_tables()
    tables["labels"] = [
        (n, 0, int(not t) if is_held_out(n) else t) for n, _, t in tables["labels"]
    ]
    for name in ("documents", "labels"):
        pq.write_table(
            create_arrow_table(tables[name], SCHEMAS[name]),
            tmp_path / f"{name}.parquet",
        )
    flipped_label_rows = collect_rows(queries.toxicity_scores(spark, str(tmp_path)))
    assert all(
        held_out == is_held_out(doc_id) for doc_id, held_out, *_ in flipped_label_rows
    )
    assert_same_rows(
        flipped_label_rows, collect_rows(queries.toxicity_scores(spark, odd_corpus_dir))
    )
