"""A toxicity classifier: FTRL-proximal logistic regression over hashed n-grams and skip-grams.

Training runs in two stages on a bounded sample of the labelled documents. First, each shard is
fitted independently on all its features, of which L1 regularization selects a few hundred. Then the
full sample is refitted on the union of the selected features, so the weights of rare toxic terms
are learned from all shards. The nonzero weights are broadcast to score the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.documents import document_key_columns, text_or_empty
from tripyard.llm.ftrl import FtrlOptimizer, logistic
from tripyard.llm.ragged import Ragged, distinct, find_sorted_indices, run_start_mask
from tripyard.llm.runtime import map_texts, ship_code, stored
from tripyard.llm.words import ALPHANUMERIC, hash_ngrams, hash_words, iter_text_chunks
from tripyard.operators.joins import broadcast_if_small

type Shapes = tuple[tuple[int, ...], ...]

_PREFILTER_SIZE = 1 << 20


@dataclass(frozen=True)
class TrainingSettings:
    """Feature, optimizer and sampling settings for training the classifier.

    `shapes` gives the word offsets of each feature type: by default unigrams, bigrams and one-word
    skip-grams. At most `max_examples` labelled documents are sampled by a hash of their id. Each
    shard holds about `shard_bytes` of text, and the model has at most `max_features` weights.
    """

    shapes: Shapes = ((0,), (0, 1), (0, 2))
    learner: FtrlOptimizer = FtrlOptimizer()
    max_examples: int = 50_000
    shard_bytes: int = 8 << 20
    max_features: int = 1 << 16


@dataclass(frozen=True)
class FeatureSet:
    """Selected features, stored as sorted 64-bit n-gram hashes."""

    shapes: Shapes
    hashes: np.ndarray

    def found_in(self, texts: pa.Array) -> Ragged:
        """Return the indices of the features present in each text."""
        indices = [np.empty(0, np.int64)]
        for ngrams in _grams(texts, self.shapes):
            candidates = distinct(ngrams[self._sieve[ngrams & (_PREFILTER_SIZE - 1)]])
            positions = find_sorted_indices(self.hashes, candidates)
            indices.append(positions[positions >= 0])
        return Ragged.from_lengths(np.concatenate(indices), list(map(len, indices[1:])))

    @cached_property
    def _sieve(self) -> np.ndarray:
        return (
            np.bincount(self.hashes & (_PREFILTER_SIZE - 1), minlength=_PREFILTER_SIZE)
            > 0
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model: a bias and the nonzero feature weights."""

    features: FeatureSet
    weights: np.ndarray
    bias: float

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        settings: TrainingSettings = TrainingSettings(),
    ) -> "ToxicityModel":
        """Train on the documents whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

        Null ids and labels are skipped, and conflicting labels resolve to toxic. Documents are
        deduplicated by id, keeping the maximum text. The result is independent of row order and
        partitioning. With no training examples, every text scores 0.1.
        """
        ship_code(documents.sparkSession)
        examples_df = _sample_training_examples(
            documents, labels, settings.max_examples
        )
        features = FeatureSet(settings.shapes, _select_features(examples_df, settings))
        features_col = map_texts(
            F.col("text"),
            lambda texts: features.found_in(texts).to_lists(),
            "array<long>",
        )
        featurized_df = examples_df.select(
            "draw", "toxic", features_col.alias("present")
        )

        def refit(table: pa.Table) -> pa.Table:
            table = table.sort_by("draw")
            index_lists = table["present"].combine_chunks()
            feature_indices = Ragged(
                index_lists.values.to_numpy(), index_lists.offsets.to_numpy()
            )
            targets = table["toxic"].to_numpy()
            num_features = len(features.hashes)
            weights, bias = settings.learner.fit(feature_indices, targets, num_features)
            return pa.table({"weights": [weights], "bias": [bias]})

        single_group = featurized_df.groupBy(F.lit("sample"))
        model_df = single_group.applyInArrow(
            refit, "weights array<double>, bias double"
        )
        empty_examples = Ragged.from_lengths(np.empty(0, np.int64), [])
        ((weights, bias),) = model_df.collect() or [
            settings.learner.fit(empty_examples, np.empty(0), 0)
        ]
        nonzero = np.flatnonzero(weights)
        return cls(
            FeatureSet(settings.shapes, features.hashes[nonzero]),
            np.array(weights)[nonzero],
            bias,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add `score`, the predicted probability that the text is toxic.

        The score depends only on the full, untruncated text; null or empty texts use just the bias.
        All rows are returned without a shuffle. An existing `score` column is replaced.
        """
        return documents.withColumn("score", self._score(documents.sparkSession))

    def remove_toxic(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below the threshold, with their columns unchanged."""
        return documents.filter(self._score(documents.sparkSession) < threshold)

    def _score(self, spark: SparkSession) -> Column:
        ship_code(spark)
        model_bc = spark.sparkContext.broadcast(self)

        def predict_proba(texts: pa.Array) -> pa.Array:
            model = model_bc.value
            indices = model.features.found_in(texts)
            margins = (
                Ragged(model.weights[indices.values], indices.offsets).sums()
                + model.bias
            )
            return pa.array(map(logistic, margins), pa.float64())

        return map_texts(text_or_empty(), predict_proba, "double")


def _grams(texts: pa.Array, shapes: Shapes) -> Iterator[np.ndarray]:
    for chunk in iter_text_chunks(texts):
        for words in hash_words(texts[chunk], ALPHANUMERIC).each():
            yield np.concatenate([hash_ngrams(words, shape) for shape in shapes]).view(
                np.int64
            )


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Materialize a sample with `draw`, `toxic` and `text`. `draw` sets the training order."""
    texts_df = documents.select(
        document_key_columns()[0], text_or_empty().alias("text")
    )
    labels_df = labels.select(
        document_key_columns()[0], F.col("toxic").cast("int").alias("toxic")
    )
    valid_df = (
        labels_df.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    matched_df = valid_df.join(
        texts_df.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    hashed_df = matched_df.withColumn("draw", F.xxhash64("doc_id"))
    candidates_df = hashed_df.filter(
        F.col("draw") / 2.0**64 + 0.5 <= 2 * max_examples / max(matched_df.count(), 1)
    )
    sampled_df = stored(
        candidates_df.orderBy("draw").limit(max_examples), "sampled_labels"
    )
    labelled_df = texts_df.join(broadcast_if_small(sampled_df), "doc_id")
    return stored(
        labelled_df.groupBy("draw", "toxic").agg(F.max("text").alias("text")),
        "examples",
    )


def _select_features(examples_df: DataFrame, settings: TrainingSettings) -> np.ndarray:
    """Return sorted hashes of the top nonzero features, by maximum absolute weight across shards."""

    def fit_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("draw")
        texts = table["text"].combine_chunks()
        hashes = np.sort(
            np.concatenate(list(map(distinct, _grams(texts, settings.shapes))))
        )
        repeated_features = FeatureSet(
            settings.shapes, distinct(hashes[~run_start_mask(hashes)])
        )
        targets = table["toxic"].to_numpy()
        num_features = len(repeated_features.hashes)
        weights, _ = settings.learner.fit(
            repeated_features.found_in(texts), targets, num_features
        )
        feature_weights = pa.table(
            {"feature": repeated_features.hashes, "weight": np.abs(weights)}
        )
        return feature_weights.filter(weights != 0)

    total_bytes = examples_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    shard_id = F.pmod("draw", F.lit(math.ceil(total_bytes / settings.shard_bytes)))
    shards = examples_df.withColumn("shard", shard_id).groupBy("shard")
    shard_weights_df = shards.applyInArrow(fit_shard, "feature long, weight double")
    max_weights_df = shard_weights_df.groupBy("feature").agg(
        F.max("weight").alias("weight")
    )
    selected_df = max_weights_df.orderBy(F.desc("weight"), "feature").limit(
        settings.max_features
    )
    return np.sort(selected_df.toArrow()["feature"].to_numpy())
