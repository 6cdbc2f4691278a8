"""A toxicity classifier: a factorization machine over hashed terms.

    log odds = bias + x * (sum of w[i]) + x^2 * (sum over pairs i < j of <v[i], v[j]>)

The sums run over the distinct terms of a text, and x normalizes by the square root of their count. The pairwise term
captures interactions that linear weights cannot, such as a word that is an insult only alongside the name of a
group. It is computed in linear time, as ((sum of v)^2 - sum of v^2) / 2.

Spark hashes the terms of the training examples and counts them by label. Feature selection keeps only the buckets
that are associated with the label or are frequent enough to matter in interactions. Restricted to those buckets, the
examples are small enough to collect and train on in memory. Scoring is a map over all documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, xxhash64

from tillhouse.llm.frames import Columns, valid_utf8_text, with_batch_computed_columns
from tillhouse.llm.texts import (
    HashIndex,
    TextBuffer,
    slice_by_size,
    build_list_array,
    unpack_list_array,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
)
from tillhouse.sources.scratch import materialize, short_lived_tables

HASH_BITS = 24
# Longer terms also emit prefixes of these byte lengths, so word forms unseen in training share a weight with known ones.
STEM_BYTES = (4, 6)
# A text with this many distinct terms has a normalization factor x of 1.
TYPICAL_TERM_COUNT = 512
# Chi-squared critical value for p = 0.001.
MIN_ASSOCIATION = 10.8


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most `max_examples` rows, restricted to the selected buckets, are collected.

    Each step drops a `dropout` fraction of the terms, so that detecting an insult does not rely on co-occurring ones.
    """

    max_examples: int = 50_000
    telling_buckets: int = 4096
    common_buckets: int = 128
    rank: int = 4
    steps: int = 600
    batch_size: int = 512
    dropout: float = 0.3
    learning_rate: float = 0.1
    weight_penalty: float = 0.25
    factor_penalty: float = 20.0
    seed: int = 0


class Features(NamedTuple):
    """Sparse features for a batch of texts: selected term indices, per-text offsets, and normalization factors x."""

    terms: np.ndarray
    offsets: np.ndarray
    x: np.ndarray

    @classmethod
    def of(
        cls, index: HashIndex, buckets: np.ndarray, offsets: np.ndarray
    ) -> "Features":
        positions, term_indices = index.find(buckets)
        return cls(
            term_indices,
            np.searchsorted(positions, offsets),
            np.sqrt(TYPICAL_TERM_COUNT / np.maximum(np.diff(offsets), 64)),
        )


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters: the sorted selected `buckets`, a weight and a row of `factors` for each, and the bias."""

    buckets: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability from 0 to 1 that the text is toxic. It depends only on the text.

        Null and empty texts are scored from the bias alone, long texts are not truncated, and duplicate rows get the
        same score. Other columns pass through unless they are named `score`; an empty table gives an empty result.
        """
        index = HashIndex(self.buckets)

        def score_batch(batch: pa.Array) -> Columns:
            return {"score": self._forward(Features.of(index, *_hash_terms(batch)))[0]}

        return with_batch_computed_columns(
            docs, valid_utf8_text(), score_batch, "score double"
        )

    def gradients(self, features: Features, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss with respect to the bias, the weights and the factors."""
        (terms, offsets, x), (probabilities, factor_sums) = features, self._forward(
            features
        )
        errors = (probabilities - labels) / len(labels)

        def sum_by_term(per_text: np.ndarray) -> np.ndarray:
            return np.bincount(
                terms, per_text.repeat(np.diff(offsets)), len(self.buckets)
            ).astype(float)

        weighted_sums = np.column_stack(
            [sum_by_term(errors * x**2 * column) for column in factor_sums.T]
        )
        return [
            errors.sum(keepdims=True),
            sum_by_term(errors * x),
            weighted_sums - self.factors * sum_by_term(errors * x**2)[:, None],
        ]

    def _forward(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted probability and the sum of its terms' factors."""
        terms, offsets, x = features
        term_params = np.column_stack(
            [self.weights, np.square(self.factors).sum(axis=1), self.factors]
        )
        sums = np.zeros((len(x), term_params.shape[1]))
        non_empty = np.diff(offsets) > 0
        sums[non_empty] = np.add.reduceat(
            term_params.take(terms, axis=0), offsets[:-1][non_empty]
        )
        log_odds = (
            self.bias
            + x * sums[:, 0]
            + x**2 * (np.square(sums[:, 2:]).sum(axis=1) - sums[:, 1]) / 2
        )
        return np.exp(-np.logaddexp(0, -log_odds)), sums[:, 2:]


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Train on `docs` joined to `labels` by `doc_id`, where `label` is 1 for toxic and 0 for non-toxic.

    Labels are sampled by hash down to `config.max_examples`. Null labels and ids are ignored, and examples
    are deduplicated by terms and label. With no examples every score is 0.
    """
    valid_labels = labels.filter("label IN (0, 1) AND doc_id IS NOT NULL").select(
        "doc_id", col("label").cast("int")
    )
    sample = (
        valid_labels.distinct()
        .orderBy(xxhash64("doc_id", lit(config.seed)), "label")
        .limit(config.max_examples)
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")

    def hash_terms(batch: pa.Array) -> Columns:
        return {"terms": build_list_array(*_hash_terms(batch))}

    hashed = with_batch_computed_columns(
        labelled, valid_utf8_text(), hash_terms, "terms array<int>"
    )
    with short_lived_tables(docs.sparkSession):
        examples = materialize(hashed.select("label", "terms").distinct())
        buckets = _select_buckets(examples, config)
        index = HashIndex(buckets)

        def extract_features(term_lists: pa.Array) -> Columns:
            terms, offsets, x = Features.of(index, *unpack_list_array(term_lists))
            return {"terms": build_list_array(terms, offsets), "x": x}

        keyed = examples.withColumn("key", xxhash64("terms", "label"))
        featurized = with_batch_computed_columns(
            keyed, col("terms"), extract_features, "terms array<int>, x double"
        )
        rows = featurized.orderBy("key").limit(config.max_examples).toArrow()
    features = Features(
        *unpack_list_array(rows["terms"].combine_chunks()), rows["x"].to_numpy()
    )
    return _descend(buckets, features, rows["label"].to_numpy(), config)


def _hash_terms(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hash buckets of each text's lowercased terms and stems, with per-text offsets."""
    texts = TextBuffer(pc.utf8_lower(batch))
    terms = texts.terms()
    text_index_bits = terms.owners << HASH_BITS
    mask = (1 << HASH_BITS) - 1
    keys = [text_index_bits | texts.hashes(terms) & mask]
    for size in STEM_BYTES:
        long_indices = np.flatnonzero(terms.ends - terms.starts > size)
        stems = terms._replace(
            starts=terms.starts[long_indices], ends=terms.starts[long_indices] + size
        )
        keys.append(text_index_bits[long_indices] | ~texts.hashes(stems) & mask)
    sorted_keys = np.sort(np.concatenate(keys))
    distinct_keys = sorted_keys[run_start_mask(sorted_keys)]
    return distinct_keys & mask, np.searchsorted(
        distinct_keys, np.arange(len(texts) + 1) << HASH_BITS
    )


def _select_buckets(examples: DataFrame, config: TrainingConfig) -> np.ndarray:
    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(
                batch["terms"].value_lengths().to_numpy(), 1 << 22
            ):
                buckets, offsets = unpack_list_array(batch["terms"][chunk])
                labels = batch["label"][chunk].to_numpy().repeat(np.diff(offsets))
                keys, counts = np.unique(buckets << 1 | labels, return_counts=True)
                yield pa.record_batch(
                    {"bucket": keys >> 1, "texts": counts, "toxic": counts * (keys & 1)}
                )

    (toxic_rate,) = examples.selectExpr("coalesce(avg(label), 0D)").first()
    partial_counts = examples.mapInArrow(
        count_buckets, "bucket int, texts bigint, toxic bigint"
    )
    counts = partial_counts.groupBy("bucket").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    # Yates's correction filters out the many buckets that co-occur with the label only a few times.
    deviation_sql = f"greatest(abs(toxic - texts * {toxic_rate!r}D) - 0.5, 0)"
    chi_squared = expr(
        f"try_divide(pow({deviation_sql}, 2), texts * {toxic_rate * (1 - toxic_rate)!r}D)"
    )
    counts = materialize(
        counts.filter("texts > 1").withColumn("association", chi_squared)
    )
    informative = counts.filter(col("association") >= MIN_ASSOCIATION).orderBy(
        desc("association"), "bucket"
    )
    frequent = counts.orderBy(desc("texts"), "bucket")
    selected = informative.limit(config.telling_buckets).union(
        frequent.limit(config.common_buckets)
    )
    return np.unique(selected.select("bucket").toArrow()["bucket"].to_numpy()).astype(
        np.int64
    )


def _descend(
    buckets: np.ndarray, examples: Features, labels: np.ndarray, config: TrainingConfig
) -> FactorizationMachine:
    """Minimize log loss with mini-batch Adam, using L1 regularization on the weights and L2 on the factors.

    Weights are kept non-negative. Otherwise frequent words act as a proxy for the bias, and texts without them look toxic.
    """
    rng = np.random.default_rng(config.seed)
    bias = np.array(
        [
            (
                np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
                if len(labels)
                else -np.inf
            )
        ]
    )
    weights = np.zeros(len(buckets))
    factors = rng.normal(0, 0.02, (len(buckets), config.rank))
    model = FactorizationMachine(buckets, bias, weights, factors)
    parameters = (bias, weights, factors)
    sizes = np.diff(examples.offsets)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(config.steps if len(labels) else 0):
        rows = rng.choice(
            len(labels), min(config.batch_size, len(labels)), replace=False
        )
        terms = examples.terms[concat_ranges(examples.offsets[rows], sizes[rows])]
        keep_mask = rng.random(len(terms)) >= config.dropout
        batch = Features(
            terms[keep_mask],
            sizes_to_offsets(keep_mask)[sizes_to_offsets(sizes[rows])],
            examples.x[rows],
        )
        gradients = model.gradients(batch, labels[rows])
        gradients[1] += config.weight_penalty / len(labels)
        gradients[2] += config.factor_penalty / len(labels) * factors
        lr = config.learning_rate * (1 - step / config.steps)
        # Each factor contributes to many interactions, so the factors use a lower learning rate.
        learning_rates = lr, lr, lr / 4
        for param, gradient, first_moment, second_moment, lr in zip(
            parameters, gradients, first_moments, second_moments, learning_rates
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (np.square(gradient) - second_moment)
            param -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
        np.maximum(weights, 0, out=weights)
    return model
