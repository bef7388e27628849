"""Score documents by the cross-entropy difference of two n-gram models (Moore and Lewis, 2010).

The target model is trained on the documents flagged as targets, and the background model on all
documents. They share the same vocabulary, order and smoothing, and the background counts are scaled
to the size of the target corpus, so the models differ only in their training data.

The models are as large as the corpus, so they are never collected. Documents are encoded in blocks.
Each block's n-gram counts are shuffled to hash buckets, summed across blocks and joined back.
Pre-aggregation means an n-gram is shuffled once per block, regardless of its frequency.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.documents import document_key_columns, text_or_empty
from tripyard.llm.ragged import Ragged, pack_each, run_offsets, unpack_each
from tripyard.llm.runtime import get_shuffle_partitions
from tripyard.llm.vocabulary import BOUNDARY, Vocabulary, unpack_block_tokens
from tripyard.llm.words import mix64

NGRAMS_PER_BUCKET = 1 << 20

_COUNTS_SCHEMA = "block long, bucket long, size long, in_target binary, in_all binary"
_SCORES_SCHEMA = "doc_id long, text_key long, n_tokens long, target_loss double, background_loss double"


@dataclass(frozen=True)
class NgramSettings:
    """Settings shared by the target and background models.

    The vocabulary contains every word that occurs at least `min_count` times in the target corpus.
    All other words map to a single unknown token. Each order is smoothed towards the next lower
    order, which is weighted as `prior_weight` observations of the context. `broadcast_words` limits
    how much of the vocabulary is broadcast and does not affect the result.
    """

    order: int = 2
    min_count: int = 2
    prior_weight: float = 200.0
    broadcast_words: int = 1 << 22

    def __post_init__(self):
        if not 1 <= self.order <= 3:
            raise ValueError("order must be 1 to 3")
        if self.prior_weight <= 0 or self.broadcast_words < 0:
            raise ValueError(
                "prior_weight must be positive, and broadcast_words not negative"
            )


def cross_entropy_difference(
    documents: DataFrame, is_target: Column, settings: NgramSettings = NgramSettings()
) -> DataFrame:
    """Return each row's document key, `n_tokens`, `target_loss`, `background_loss` and `score`.

    Losses are in bits per token. The score is the background loss minus the target loss, so higher
    means closer to the target corpus. Each row's own counts are excluded from the models that score
    it (leave-one-out), which makes target and non-target documents comparable.

    Tokens are lowercased words plus an end token. Null or empty texts have only the end token, and
    long texts are not truncated. A null `is_target` is treated as false, and all scores are 0 if
    there are no targets. Duplicate rows are all counted and returned, and ids may be null. Other
    columns are ignored. Empty input returns no rows.
    """
    target_flag = F.coalesce(is_target, F.lit(False)).alias("is_target")
    keyed_df = documents.select(
        *document_key_columns(), target_flag, text_or_empty().alias("text")
    )
    target_df = keyed_df.filter("is_target")
    vocabulary = Vocabulary.of(target_df, settings.min_count, settings.broadcast_words)
    blocks = vocabulary.encode(keyed_df)

    sizes = _Sizes.of(blocks)
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    num_buckets = max(
        num_partitions, settings.order * sizes.tokens // NGRAMS_PER_BUCKET
    )
    models = _NgramModels(
        settings, vocabulary.size + 2, vocabulary.id_limit | 1, sizes, num_buckets
    )

    partial_counts = blocks.mapInArrow(
        lambda batches: models.count(batches), f"{_COUNTS_SCHEMA}, grams binary"
    )
    total_counts = partial_counts.groupBy("bucket").applyInArrow(
        _aggregate_bucket_counts, _COUNTS_SCHEMA
    )
    cogrouped = blocks.groupBy("block").cogroup(total_counts.groupBy("block"))
    losses = cogrouped.applyInArrow(
        lambda block, counts: models.score(block, counts), _SCORES_SCHEMA
    )
    return losses.withColumn("score", F.col("background_loss") - F.col("target_loss"))


def _unpack_column(cells: pa.Table, column: str) -> np.ndarray:
    return unpack_each(cells[column].combine_chunks(), cells["size"].to_numpy())


def _pack_column(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pack_each(Ragged.from_lengths(values, sizes))


def _aggregate_bucket_counts(cells: pa.Table) -> pa.Table:
    """Replace the per-block n-gram counts in one bucket with corpus-wide totals."""
    _, ngram_indices = np.unique(_unpack_column(cells, "grams"), return_inverse=True)
    result = cells.select(["block", "bucket", "size"])
    for column in ("in_target", "in_all"):
        totals = np.bincount(ngram_indices, _unpack_column(cells, column)).astype(
            np.int64
        )
        result = result.append_column(
            column, _pack_column(totals[ngram_indices], cells["size"].to_numpy())
        )
    return result


class _Sizes(NamedTuple):
    target_documents: int
    target_tokens: int
    documents: int
    tokens: int

    @classmethod
    def of(cls, blocks: DataFrame) -> "_Sizes":
        lengths_df = blocks.select(F.inline(F.arrays_zip("is_target", "lengths")))
        length_cols = F.when(F.col("is_target"), F.col("lengths")), F.col("lengths")
        agg_exprs = (
            F.zeroifnull(agg_fn(col))
            for col in length_cols
            for agg_fn in (F.count, F.sum)
        )
        return cls(*lengths_df.agg(*agg_exprs).first())


class _BlockNgrams(NamedTuple):
    """A block's distinct n-grams of all orders, sorted by bucket.

    `at[k][i]` is the index of the n-gram of order `k + 1` that ends at token `i`.
    """

    tokens: Ragged
    in_target: np.ndarray
    keys: np.ndarray
    buckets: np.ndarray
    at: np.ndarray


@dataclass(frozen=True)
class _NgramModels:
    """The parameters a task needs for both models, excluding their n-gram counts.

    An n-gram's key encodes its token ids as digits in base `radix`. The base is odd, so a key that
    overflows 64 bits wraps around to a hash that still depends on every id.
    """

    settings: NgramSettings
    symbols: int
    radix: int
    sizes: _Sizes
    buckets: int

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count each block's n-grams, producing one row of keys and counts per block and bucket."""
        for block in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            ngrams = self._grams(block)
            target_counts = np.bincount(
                ngrams.at[:, ngrams.in_target].ravel(), minlength=len(ngrams.keys)
            )
            offsets = run_offsets(ngrams.buckets)
            sizes = np.diff(offsets)
            yield pa.record_batch(
                {
                    "block": pa.repeat(block["block"][0], len(sizes)),
                    "bucket": ngrams.buckets[offsets[:-1]],
                    "size": sizes,
                    "in_target": _pack_column(target_counts, sizes),
                    "in_all": _pack_column(np.bincount(ngrams.at.ravel()), sizes),
                    "grams": _pack_column(ngrams.keys, sizes),
                }
            )

    def score(self, block: pa.Table, cells: pa.Table) -> pa.Table:
        """Compute each document's target and background loss from corpus-wide n-gram counts."""
        ngrams, cells = self._grams(block), cells.sort_by("bucket")
        doc_indices = ngrams.tokens.owners()
        in_doc_counts = np.empty_like(ngrams.at)
        for order, ngram_indices in enumerate(ngrams.at):
            _, inverse, counts = np.unique(
                doc_indices << 32 | ngram_indices, False, True, True
            )
            in_doc_counts[order] = counts[inverse]

        def compute_loss(
            column: str, in_model: np.ndarray, num_docs: int, num_tokens: int
        ) -> np.ndarray:
            counts = _unpack_column(cells, column)[ngrams.at] - in_doc_counts * in_model
            num_other_tokens = (
                num_tokens - ngrams.tokens.lengths[doc_indices] * in_model
            )
            scale = self.sizes.target_tokens / max(num_tokens, 1)
            return self._loss(
                ngrams.tokens, counts, num_docs - in_model, num_other_tokens, scale
            )

        return pa.table(
            {
                "doc_id": block["doc_id"][0].values,
                "text_key": block["text_key"][0].values,
                "n_tokens": ngrams.tokens.lengths,
                "target_loss": compute_loss(
                    "in_target", ngrams.in_target, *self.sizes[:2]
                ),
                "background_loss": compute_loss(
                    "in_all", np.ones(len(doc_indices), bool), *self.sizes[2:]
                ),
            }
        )

    def _loss(
        self,
        tokens: Ragged,
        counts: np.ndarray,
        num_docs: np.ndarray,
        context_counts: np.ndarray,
        scale: float,
    ) -> np.ndarray:
        """Return each document's loss in bits per token. Unigrams use add-one smoothing."""
        prob = 1 / self.symbols
        weight = self.symbols
        starts = tokens.offsets[:-1]
        for ngram_counts in counts:
            prob = (scale * ngram_counts + weight * prob) / (
                scale * context_counts + weight
            )
            # The context of the next order is the n-gram that ends one token earlier.
            context_counts = np.roll(ngram_counts, 1)
            weight = self.settings.prior_weight
            context_counts[starts] = num_docs[starts]
        return Ragged(-np.log2(prob), tokens.offsets).sums() / tokens.lengths

    def _grams(self, block: pa.Table | pa.RecordBatch) -> _BlockNgrams:
        tokens = unpack_block_tokens(block)
        target_mask = (
            block["is_target"][0]
            .values.to_numpy(zero_copy_only=False)
            .repeat(tokens.lengths)
        )

        keys = []
        ngram_indices = []
        context_keys = 0
        boundary_key = 0
        for _ in range(self.settings.order):
            ngram_keys = context_keys * self.radix + tokens.values
            unique_keys, inverse = np.unique(ngram_keys, return_inverse=True)
            ngram_indices.append(inverse + sum(map(len, keys)))
            keys.append(unique_keys)
            context_keys = np.roll(ngram_keys, 1)
            boundary_key = boundary_key * self.radix + BOUNDARY
            context_keys[tokens.offsets[:-1]] = boundary_key

        keys = np.concatenate(keys)
        buckets = (mix64(keys.view(np.uint64)) % self.buckets).view(np.int64)
        sort_order = np.argsort(
            buckets.astype(np.min_scalar_type(self.buckets)), kind="stable"
        )
        ranks = np.empty_like(sort_order)
        ranks[sort_order] = np.arange(len(sort_order))
        return _BlockNgrams(
            tokens,
            target_mask,
            keys[sort_order],
            buckets[sort_order],
            ranks[ngram_indices],
        )
