"""A quality classifier: regularised quadratic discriminant analysis (QDA) over document-level text features.

Each class is modelled as a Gaussian. Fitting takes a single pass in which every task aggregates the moments of
its partition, so all labelled rows are used and only two small matrices are collected to the driver. The score
is the posterior probability, computed from the difference of two Mahalanobis log-densities using Cholesky
factors that are inverted once and stored in the model.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from tillhouse.llm.frames import (
    Columns,
    fits_broadcast,
    text_or_empty,
    with_batch_computed_columns,
)
from tillhouse.llm.line_rules import SYMBOLS, count_repeated_window_words
from tillhouse.llm.texts import (
    TextBuffer,
    build_list_array,
    unpack_list_array,
    flag_duplicates,
    run_start_mask,
    segment_sums,
)
from tillhouse.operators.balance import skew_join

STATISTICS = (
    "log_words",
    "log_word_length",
    "symbols",
    "exclamations",
    "capitals",
    "digits",
    "punctuation",
    "line_breaks",
    "short_words",
    "reused_words",
    "doubled_words",
    "repeated_phrases",
)

# Additive smoothing: ratios assume this many extra plain words per text, so short texts cannot give extreme values.
_PADDING_WORDS = 20
_PADDING_BYTES = 5 * _PADDING_WORDS


@dataclass(frozen=True)
class Gaussian:
    """A class's mean, inverse covariance Cholesky factor, and log prior minus the Cholesky log-determinant."""

    mean: np.ndarray
    whitener: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        return self.log_weight - 0.5 * np.square(
            (features - self.mean) @ self.whitener.T
        ).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """A fitted QDA model. `classes` holds the low- and high-quality Gaussians, or None if a class had no examples."""

    good_share: float
    classes: tuple[Gaussian, Gaussian] | None

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        if self.classes is None:
            return np.full(len(features), self.good_share)
        log_negative, log_positive = (
            gaussian.log_density(features) for gaussian in self.classes
        )
        return np.exp(log_positive - np.logaddexp(log_negative, log_positive))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability from 0 to 1 that the document is high quality, based only on its text.

        Null text is scored as empty, long texts are not truncated, and duplicate rows get the same score.
        Other columns pass through unless they are named `score`. Empty input gives an empty result.
        """
        return with_batch_computed_columns(
            docs,
            text_or_empty(),
            lambda batch: {
                "score": self.probabilities(_compute_statistics(TextBuffer(batch)))
            },
            "score double",
        )

    def score_statistics(self, features_df: DataFrame) -> DataFrame:
        """Like `score`, but use the features precomputed by `with_statistics`."""
        return with_batch_computed_columns(
            features_df,
            col("statistics"),
            lambda batch: {"score": self.probabilities(_to_feature_matrix(batch))},
            "score double",
        )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add `statistics`, the vector of transformed features listed in `STATISTICS`. Values are always finite."""

    def compute_features(batch: pa.Array) -> Columns:
        features = _compute_statistics(TextBuffer(batch))
        return {
            "statistics": build_list_array(
                features.ravel(), np.arange(len(features) + 1) * len(STATISTICS)
            )
        }

    return with_batch_computed_columns(
        docs, text_or_empty(), compute_features, "statistics array<double>"
    )


def labelled_statistics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Build training examples: `doc_id`, `label` and `statistics` for each matching document and label.

    If the labels are small enough to broadcast, they are joined before feature extraction. Otherwise features
    are computed for all documents and then joined, so text is never shuffled. Both paths return the same rows:
    null ids do not match, duplicate rows are preserved, and other columns are dropped.
    """
    texts = docs.select("doc_id", "text")
    labels = labels.select("doc_id", "label")
    if fits_broadcast(labels, "32"):
        examples = with_statistics(texts.join(broadcast(labels), "doc_id"))
    else:
        examples = skew_join(with_statistics(texts), labels, "doc_id")
    return examples.select("doc_id", "label", "statistics")


def fit_quality_model(
    examples: DataFrame, *, pooling: float = 0.3, ridge: float = 0.0005
) -> QualityModel:
    """Fit on rows with non-null `statistics` and a `label` of 1 (high quality) or 0 (low). Others are ignored.

    Each class covariance is shrunk towards the pooled covariance with weight `pooling`, and has `ridge` added
    to its diagonal, which keeps it invertible with few examples or constant features. If only one class is
    present, every score equals that label. With no examples, every score defaults to 1.
    """
    valid_examples = examples.filter("label IN (0, 1) AND statistics IS NOT NULL")
    moments = _class_moments(
        valid_examples.select(col("label").cast("int"), "statistics")
    )
    counts = moments[:, 0, 0]
    if not counts.all():
        return QualityModel(float(counts[0] == 0), None)
    priors = counts / counts.sum()
    means = moments[:, 0, 1:] / counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    pooled_covariance = np.average(covariances, axis=0, weights=priors)
    shrunk_covariances = (
        (1 - pooling) * covariances
        + pooling * pooled_covariance
        + ridge * np.eye(len(STATISTICS))
    )
    return QualityModel(
        float(priors[1]), tuple(map(Gaussian.of, means, shrunk_covariances, priors))
    )


def _class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer product of (1, statistics) with itself for each label.

    The aggregation runs in the JVM. A second Python operator in the feature extraction stage would double the
    Python workers on every executor, and they would retain their memory through all later jobs.
    """
    terms = ["1D", *(f"statistics[{i}]" for i in range(len(STATISTICS)))]
    rows, columns = np.triu_indices(len(terms))
    sum_exprs = ", ".join(
        f"sum({terms[row]} * {terms[column]})" for row, column in zip(rows, columns)
    )
    moments = np.zeros((2, len(terms), len(terms)))
    for label, totals in (
        examples.groupBy("label").agg(expr(f"array({sum_exprs}) AS totals")).collect()
    ):
        moments[label, rows, columns] = moments[label, columns, rows] = totals
    return moments


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return unpack_list_array(statistics)[0].reshape(-1, len(STATISTICS))


def _compute_statistics(texts: TextBuffer) -> np.ndarray:
    """Compute one feature row per text. Log and arcsine square root transforms roughly stabilise the variance."""
    data, words = texts.data, texts.words()
    hashes = texts.hashes(words)
    doc_indices = words.owners
    word_lengths = words.ends - words.starts
    n_words = words.counts + _PADDING_WORDS
    n_bytes = np.diff(texts.bounds) + _PADDING_BYTES

    def compute_byte_feature(mask: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(texts.count(mask) / n_bytes))

    def compute_word_feature(counts: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(counts / n_words))

    statistics = {
        "log_words": np.log(n_words),
        "log_word_length": np.log(
            (segment_sums(word_lengths, words.offsets) + _PADDING_BYTES) / n_words
        ),
        "symbols": compute_byte_feature(texts.any_of(SYMBOLS)),
        "exclamations": compute_byte_feature(texts.any_of(b"!?")),
        "capitals": compute_byte_feature(data - ord("A") < 26),
        "digits": compute_byte_feature(data - ord("0") < 10),
        "punctuation": compute_byte_feature(texts.any_of(b".,;:")),
        "line_breaks": compute_byte_feature(texts.any_of(b"\n")),
        "short_words": compute_word_feature(
            segment_sums(word_lengths <= 3, words.offsets)
        ),
        "reused_words": compute_word_feature(
            segment_sums(flag_duplicates(hashes, doc_indices)[1], words.offsets)
        ),
        "doubled_words": compute_word_feature(
            segment_sums(~run_start_mask(hashes, doc_indices), words.offsets)
        ),
        "repeated_phrases": compute_word_feature(
            count_repeated_window_words(words, hashes)
        ),
    }
    return np.column_stack([statistics[name] for name in STATISTICS])
