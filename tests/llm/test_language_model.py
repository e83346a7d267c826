"""Test the network's numerics, exact token counts, and improvement over the unigram baseline on held-out documents."""

from __future__ import annotations

import zlib
from collections import Counter
from math import log10
from random import Random

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from cartlore.llm import recurrent_network
from cartlore.llm.language_model import (
    LanguageModel,
    language_model_scores_query,
    score_documents,
    train_language_model,
)
from cartlore.llm.recurrent_network import END, Architecture, Network, Trainer
from cartlore.operators.lineage import scratch_scope
from cartlore.sql import load_statement
from tests.comparison import assert_same_rows, connect, collect_tuples
from tests.llm.corpora import make_edge_case_rows, documents, generate_text, split_words

ARCHITECTURE = Architecture((0, 1, 4, 9), hidden=4)


def random_network() -> Network:
    n_weights = len(ARCHITECTURE.initial_weights(np.ones(9), 0))
    return Network(ARCHITECTURE, np.random.default_rng(0).normal(0, 0.7, n_weights))


def reference_log_likelihood(flat_weights: np.ndarray, symbols: list[int]) -> float:
    """Compute the log-likelihood one symbol at a time, directly from the model equations."""
    weights = ARCHITECTURE.views(flat_weights)
    total = 0.0
    state = np.zeros(4)
    previous = END
    for symbol in symbols:
        state = state * (previous != END)
        input_proj = (
            weights.input @ weights.embedding[previous] + weights.gate_bias[:, 0]
        ).reshape(3, 4)
        hidden_proj = (weights.recurrent @ state).reshape(3, 4)
        update, reset = np.exp(-np.logaddexp(0, -input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id = np.searchsorted(ARCHITECTURE.class_bounds, symbol, "right") - 1
        class_scores = np.exp(weights.class_output @ [*state, 1])
        symbol_scores = np.exp(weights.symbol_output @ [*state, 1])
        total += np.log(class_scores[class_id] / class_scores.sum())
        total += np.log(
            symbol_scores[symbol]
            / symbol_scores[
                slice(*ARCHITECTURE.class_bounds[class_id : class_id + 2])
            ].sum()
        )
        previous = symbol
    return total


@pytest.mark.parametrize("window_tokens", [1, 16, 10_000])
def test_windowed_scoring_matches_full_sequence_likelihood(monkeypatch, window_tokens):
    monkeypatch.setattr(recurrent_network, "_SCORING_WINDOW_TOKENS", window_tokens)
    network, rng = random_network(), Random(0)
    sequences = [
        [*rng.choices(range(1, 9), k=length), END] for length in (5, 0, 200, 5, 31)
    ]
    actual = network.log_likelihoods(
        np.concatenate(sequences), np.array([len(seq) for seq in sequences])
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network.weights, seq) for seq in sequences]
    )


def test_large_weights_do_not_overflow_softmax():
    weights = 60 * random_network().weights
    symbols = [3, 8, 1, 5, END]
    actual = Network(ARCHITECTURE, weights.astype(np.float32)).log_likelihoods(
        np.array(symbols), np.array([5])
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(weights, symbols)], rel=1e-3
    )


def test_backpropagation_matches_finite_differences():
    network = random_network()
    batch = [[3, 8, 1, END, 5, 5, 2], [7, END, END, 4, 6, 1, 3]]
    inputs = np.array([[END, *seq[:-1]] for seq in batch]).T
    gradient, _ = network.gradient(inputs, np.array(batch).T, network.blank_state(2))

    def compute_loss(weights: np.ndarray) -> float:
        return (
            -sum(reference_log_likelihood(weights, seq) for seq in batch) / inputs.size
        )

    perturbations = 1e-6 * np.eye(len(gradient))
    expected = [
        (compute_loss(network.weights + delta) - compute_loss(network.weights - delta))
        / 2e-6
        for delta in perturbations
    ]
    assert gradient == pytest.approx(expected, abs=1e-7)


def test_network_learns_long_range_dependency():
    rng = Random(0)
    architecture = Architecture((0, 1, 4, 9), hidden=12)

    def make_sequence(opening: int, closing: int) -> list[int]:
        return [opening, *rng.choices(range(4, 9), k=5), closing, END]

    network = Network(architecture, architecture.initial_weights(np.ones(9), 0))
    trainer = Trainer(network, window=16, learning_rate=0.02)
    for _ in range(4):
        trainer.learn(
            np.concatenate(
                [
                    make_sequence(symbol, symbol)
                    for symbol in rng.choices([1, 2], k=4000)
                ]
            )
        )
    matched_score, mismatched_score = network.log_likelihoods(
        np.array(make_sequence(1, 1) + make_sequence(1, 2)), np.array([8, 8])
    )
    assert matched_score > mismatched_score + 3


@pytest.mark.usefixtures("as_if_large")
def test_counts_are_exact_for_edge_cases_and_words_outside_shortlist(spark):
    train_rows = make_edge_case_rows() + [
        (key, generate_text(key), None, None) for key in range(40)
    ]
    eval_rows = make_edge_case_rows() + [
        (1, generate_text(99, language="de"), None, None),
        (2, "unheard " * 3000, None, None),
    ]
    model = train_language_model(
        documents(spark, train_rows), own_symbols=20, shortlist_size=50, rounds=2
    )
    scores_df = score_documents(documents(spark, eval_rows), model)

    counts = Counter(
        token
        for _, text, *_ in train_rows
        for token in [*split_words(text, lower=True), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for key, text, *_ in eval_rows:
        token_counts = [
            counts[token] for token in [*split_words(text, lower=True), None]
        ]
        base_score = sum(
            log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                key,
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                base_score,
            )
        )
    assert 0 < len(model.lexicon.shortlist) <= 50
    assert_same_rows(collect_tuples(scores_df.drop("score", "perplexity")), expected)
    assert all(-np.inf < row.score < 0 for row in scores_df.collect())


def test_untrained_model_probabilities_sum_to_one(spark):
    train_rows = [(key, generate_text(key), None, None) for key in range(40)]
    model = train_language_model(
        documents(spark, train_rows), own_symbols=20, shortlist_size=50, rounds=0
    )
    words = sorted({word for _, text, *_ in train_rows for word in split_words(text)})
    eval_df = documents(
        spark,
        [(key, word, None, None) for key, word in enumerate(["", "unheard", *words])],
    )
    end_prob, unknown_prob, *known_probs = (
        10**row.score
        for row in score_documents(eval_df, model).orderBy("doc_id").collect()
    )
    n_suffix_classes = len(model.lexicon.masses) - 21
    assert end_prob + (
        sum(known_probs) + n_suffix_classes * unknown_prob
    ) / end_prob == pytest.approx(1, abs=1e-5)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    scores_df = language_model_scores_query(spark, medium_dir)
    with connect(medium_dir) as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        expected = connection.execute(load_statement("unigram_scores")).fetchall()
    assert [dtype for _, dtype in scores_df.dtypes] == [
        "bigint",
        "boolean",
        *["bigint"] * 3,
        *["double"] * 3,
    ]
    assert_same_rows(collect_tuples(scores_df.drop("score", "perplexity")), expected)
    held_out = scores_df.where("held_out").toPandas()
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.2
    assert (held_out.score > held_out.base_score).mean() > 0.9


def test_saved_model_reproduces_scores_after_scratch_cleanup(spark, tmp_path):
    docs_df = documents(
        spark, [(key, generate_text(key), None, None) for key in range(50)]
    )
    with scratch_scope(spark):
        model = train_language_model(
            docs_df.where("doc_id < 40"), own_symbols=20, shortlist_size=50, rounds=1
        )
        expected = collect_tuples(score_documents(docs_df, model))
        model.save(tmp_path)
    loaded_model = LanguageModel.load(spark, tmp_path)

    assert_same_rows(collect_tuples(score_documents(docs_df, loaded_model)), expected)
    with pytest.raises(AnalysisException, match="exists"):
        loaded_model.save(tmp_path)


def test_training_and_scoring_handle_empty_input(spark, no_documents, tmp_path):
    model = train_language_model(no_documents, rounds=1)
    model.save(tmp_path)
    assert LanguageModel.load(spark, tmp_path).lexicon.tokens == 0
    (scored_row,) = score_documents(
        documents(spark, [(1, "two words", None, None)]), model
    ).collect()
    assert scored_row[:5] == (1, 3, 0, 0, pytest.approx(0)) and scored_row.score < 0
    assert score_documents(no_documents, model).collect() == []
