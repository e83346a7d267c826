"""Train a gated recurrent language model on a corpus, and score whole documents with it.

Training is data-parallel, using iterative parameter mixing (McDonald et al., 2010). In each round, every task
trains on its own partition starting from the shared weights, and an aggregation averages the results. Each
document is assigned to exactly one round, so training makes a single pass over the corpus.

A word's probability is P(class) * P(symbol | class) * P(word | symbol). The network predicts the first two
factors, and the third comes from the counts in the ``lexicon``. This is a normalised distribution over all known
words plus one unknown word per suffix bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.llm.corpus import document_id, read_corpus_table, sanitize_text
from cartlore.llm.lexicon import (
    SLICE_BYTES,
    SMOOTHING,
    Lexicon,
    count_tokens,
    build_lexicon,
    words_to_symbols,
    append_end_symbols,
)
from cartlore.llm.recurrent_network import Architecture, Network, Trainer
from cartlore.llm.workers import (
    to_list_array,
    split_lowercase_words,
    sum_segments,
    slice_text_batches,
)
from cartlore.operators.joins import join_lookup
from cartlore.operators.lineage import materialize, scratch_scope

# Weights are split into rows of this size to distribute the averaging across tasks.
_WEIGHTS_PER_ROW = 64


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Unless it is saved, its word counts are lost when the Spark application ends."""

    lexicon: Lexicon
    architecture: Architecture
    weights: np.ndarray

    def save(self, path: str) -> None:
        """Write the model as two Parquet tables. Never overwrites a model, and a partial write cannot be loaded."""
        counts = self.lexicon.counts
        counts.write.parquet(f"{path}/counts")
        network = {
            "own_symbols": [len(self.lexicon.own_words)],
            "shortlist_size": [len(self.lexicon.shortlist)],
            "class_bounds": [self.architecture.class_bounds],
            "hidden": [self.architecture.hidden],
            "weights": [self.weights],
        }
        counts.sparkSession.createDataFrame(pa.table(network)).write.parquet(
            f"{path}/network"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a saved model. It produces the same scores as the original."""
        network = spark.read.parquet(f"{path}/network").first()
        lexicon = build_lexicon(
            spark.read.parquet(f"{path}/counts"),
            network.own_symbols,
            network.shortlist_size,
        )
        architecture = Architecture(tuple(network.class_bounds), network.hidden)
        return cls(lexicon, architecture, np.array(network.weights, np.float32))


def train_language_model(
    documents: DataFrame,
    hidden_size: int = 16,
    own_symbols: int = 1536,
    num_classes: int = 32,
    bptt_steps: int = 16,
    rounds: int = 3,
    learning_rate: float = 0.02,
    shortlist_size: int = 1 << 18,
    seed: int = 0,
) -> LanguageModel:
    """Train on the full ``text`` of every row, including duplicates. Null text is treated as empty.

    Word counts are exact, but the weights vary slightly with partitioning. Empty input gives an untrained model.

    Args:
        hidden_size: size of the recurrent hidden state.
        own_symbols: number of most frequent words that get a dedicated symbol.
        num_classes: number of classes in the factored output softmax.
        bptt_steps: number of tokens for truncated backpropagation. The hidden state carries over between windows.
        rounds: number of weight-averaging rounds. Each round uses twice as many documents as the previous one.
        shortlist_size: maximum number of word counts to broadcast. The rest are joined, with the same result.
    """
    texts = documents.select(document_id(), sanitize_text())
    lexicon = count_tokens(texts, own_symbols, max(shortlist_size, own_symbols))
    architecture = Architecture(
        _compute_class_bounds(lexicon.masses, num_classes), hidden_size
    )
    model = LanguageModel(
        lexicon, architecture, architecture.initial_weights(lexicon.masses, seed)
    )
    bucket = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2**rounds - 1)) + 1
    for round_index in range(rounds):
        round_texts = texts.filter(
            (bucket >= 2**round_index) & (bucket < 2 ** (round_index + 1))
        )
        model = replace(
            model,
            weights=_train_and_average_weights(
                round_texts, model, bptt_steps, learning_rate / (round_index + 1)
            ),
        )
    return model


def _compute_class_bounds(
    symbol_counts: np.ndarray, num_classes: int
) -> tuple[int, ...]:
    """Split symbols into classes of equal total sqrt frequency, minimising the expected within-class softmax size."""
    cumulative = np.cumsum(np.sqrt(symbol_counts))
    class_starts = np.searchsorted(
        cumulative, cumulative[-1] * np.arange(num_classes) / num_classes
    )
    return (*np.unique(class_starts).tolist(), len(symbol_counts))


def _train_and_average_weights(
    texts: DataFrame, model: LanguageModel, bptt_steps: int, learning_rate: float
) -> np.ndarray:
    """Train on each partition and return the average of the resulting weights, weighted by token count."""
    architecture = model.architecture
    initial_weights = model.weights
    dedicated_words = model.lexicon.own_words
    shape = -(-len(initial_weights) // _WEIGHTS_PER_ROW), _WEIGHTS_PER_ROW

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(architecture, initial_weights)
        num_tokens = 0
        trainer = Trainer(network, bptt_steps, learning_rate)
        for batch in slice_text_batches(batches, SLICE_BYTES):
            words, word_counts = split_lowercase_words(batch["text"])
            trainer.learn(
                append_end_symbols(
                    words_to_symbols(words, dedicated_words), word_counts
                )
            )
            num_tokens += len(words) + len(batch)
        if num_tokens:
            weights = to_list_array(
                np.resize(network.weights, shape).ravel(), [shape[1]] * shape[0]
            )
            yield pa.record_batch(
                {
                    "row": np.arange(shape[0]),
                    "tokens": [num_tokens] * shape[0],
                    "weights": weights,
                }
            )

    means_sql = ", ".join(
        f"sum(double(tokens) * weights[{i}]) / sum(tokens)"
        for i in range(_WEIGHTS_PER_ROW)
    )
    averaged = (
        texts.select("text")
        .mapInArrow(train_partition, "row bigint, tokens bigint, weights array<float>")
        .groupBy("row")
        .agg(F.expr(f"array({means_sql}) AS weights"))
        .toArrow()
        .sort_by("row")
    )
    if not len(averaged):
        return initial_weights
    return (
        pc.list_flatten(averaged["weights"])
        .to_numpy()[: len(initial_weights)]
        .astype(np.float32)
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log probability of each ``text``, without truncation and including the end-of-document token.

    Null text is treated as empty, so only its end token is scored. Every row produces one result, including
    duplicates and rows with a null id. Other columns are ignored, and empty input returns no rows.

    Returns:
        ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, the model's log10 probability
        as ``score`` and that of a smoothed unigram model as ``base_score``, and the ``perplexity`` per token.
    """
    lexicon = model.lexicon
    with scratch_scope(documents.sparkSession) as materialize_result:
        scored = _score_with_shortlist(
            documents.select(document_id(), sanitize_text()), model
        )
        scored = materialize(
            scored.withColumn("serial", F.monotonically_increasing_id())
        )
        unlisted_words = scored.select("serial", F.explode("unlisted").alias("word"))
        corrections = (
            join_lookup(
                unlisted_words,
                lexicon.counts.drop("ending"),
                "word",
                spread_by="serial",
            )
            .groupBy("serial")
            .agg(
                F.count("*").alias("also_known"),
                F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("gain"),
            )
        )
        log_counts = F.col("log_counts") + F.zeroifnull("gain")
        log_total = log10(lexicon.tokens + SMOOTHING * (lexicon.distinct_tokens + 1))
        results = scored.join(corrections, "serial", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_listed") + F.zeroifnull("also_known")).alias("n_known"),
            F.lit(lexicon.tokens).cast("long").alias("train_tokens"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("log_per_count")).alias("score"),
        )
        return materialize_result(
            results.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
        )


def _score_with_shortlist(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each text, provisionally treating words outside the shortlist (``unlisted``) as unknown.

    The score is ``log_counts + log_per_count``. The first term sums log10 of each token's smoothed count. The
    second sums log10 of each symbol's predicted probability divided by that symbol's smoothed count.
    """
    lexicon = model.lexicon
    architecture = model.architecture
    weights = model.weights
    dedicated_words = lexicon.own_words
    log_symbol_counts = np.log10(lexicon.masses)
    end_token_count = lexicon.documents
    shortlist_broadcast = texts.sparkSession.sparkContext.broadcast(lexicon.shortlist)

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(architecture, weights)
        shortlist = shortlist_broadcast.value
        for batch in slice_text_batches(batches, SLICE_BYTES):
            words, word_counts = split_lowercase_words(batch["text"])
            words = words.dictionary_encode()
            lengths = word_counts + 1
            distinct_words = words.dictionary
            word_indices = words.indices.to_numpy()
            counts = (
                shortlist["count"]
                .take(pc.index_in(distinct_words, shortlist["word"]))
                .fill_null(0)
                .to_numpy()
            )
            symbols = append_end_symbols(
                words_to_symbols(distinct_words, dedicated_words)[word_indices],
                word_counts,
            )
            symbol_log_probs = network.log_likelihoods(symbols, lengths) / np.log(10)
            is_unlisted = (counts == 0)[word_indices]
            num_unlisted = sum_segments(is_unlisted, word_counts)
            log_count_sums = sum_segments(
                np.log10(counts + SMOOTHING)[word_indices], word_counts, float
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": lengths,
                    "n_listed": word_counts - num_unlisted + (end_token_count > 0),
                    "log_counts": log_count_sums + log10(end_token_count + SMOOTHING),
                    "log_per_count": symbol_log_probs
                    - sum_segments(log_symbol_counts[symbols], lengths, float),
                    "unlisted": to_list_array(
                        distinct_words.take(word_indices[is_unlisted]), num_unlisted
                    ),
                }
            )

    totals_ddl = (
        "n_tokens bigint, n_listed bigint, log_counts double, log_per_count double"
    )
    return texts.mapInArrow(
        score_partition, f"doc_id bigint, {totals_ddl}, unlisted array<string>"
    )


def is_held_out() -> Column:
    """Flag a deterministic 10% holdout split by the CRC-32 of the id string. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(True)
    ).alias("held_out")


def language_model_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a recurrent language model trained on 90% of the corpus."""
    documents = read_corpus_table(spark, data_dir)
    scores = score_documents(
        documents, train_language_model(documents.filter(~is_held_out()))
    )
    return scores.select("doc_id", is_held_out(), *scores.columns[1:])
