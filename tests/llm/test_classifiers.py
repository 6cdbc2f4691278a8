"""Test the quality and toxicity classifiers against held-out labels and reference formulas."""

import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import create_df, collect_rows, read_table_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    create_documents_df,
)
from tillhouse.llm import queries
from tillhouse.llm.quality import (
    STATISTICS,
    fit_quality_model,
    labelled_statistics,
    with_statistics,
)
from tillhouse.llm.toxicity import (
    FactorizationMachine,
    Features,
    TrainingConfig,
    fit_toxicity_model,
)

# Maps each report to its label column, score threshold, and the modulus and remainder of its holdout split.
REPORTS = {
    queries.quality_scores: ("quality", 0.7, 4, 2),
    queries.toxicity_scores: ("toxic", 0.5, 5, 0),
}


def is_held_out(report, doc_id):
    *_, modulus, remainder = REPORTS[report]
    return zlib.crc32(str(doc_id).encode()) % modulus == remainder


# The labels are noisy: about 5% of the documents labelled toxic contain no insult.
@pytest.mark.parametrize(
    "report, least_right",
    [(queries.quality_scores, (0.98, 0.99)), (queries.toxicity_scores, (0.99, 0.92))],
)
def test_held_out_recall_meets_minimum_for_both_classes(
    spark, large_shop, report, least_right
):
    column, threshold, *_ = REPORTS[report]
    scored = collect_by_id(report(spark, large_shop))
    labels = read_table_rows(large_shop, "labels", "doc_id", column)
    assert len(scored) == len(read_table_rows(large_shop, "documents", "doc_id"))
    for doc_id, row in scored.items():
        assert 0 <= row.score <= 1
        assert (row.held_out, row.predicted) == (
            is_held_out(report, doc_id),
            row.score >= threshold,
        )
    for class_id in (0, 1):
        correct = [
            scored[n].predicted == label
            for n, label in labels
            if label == class_id and scored[n].held_out
        ]
        assert sum(correct) >= least_right[class_id] * len(correct) > 0


@pytest.mark.parametrize("report", REPORTS)
def test_held_out_labels_do_not_affect_scores(spark, sample_shop, tmp_path, report):
    column = REPORTS[report][0]
    labels = read_table_rows(sample_shop, "labels", "doc_id", column)
    flipped = [
        {"doc_id": doc_id, column: label ^ is_held_out(report, doc_id)}
        for doc_id, label in labels
    ]
    edge_case_rows = [
        *flipped[:20],
        {"doc_id": None, column: 1},
        {"doc_id": 1, column: None},
    ]
    pq.write_table(
        pa.Table.from_pylist(flipped + edge_case_rows), tmp_path / "labels.parquet"
    )
    texts = pq.read_table(
        f"{sample_shop}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(texts, tmp_path / "documents.parquet")
    before, after = (
        dict(report(spark, str(p)).select("doc_id", "score").collect())
        for p in (sample_shop, tmp_path)
    )
    assert after == pytest.approx(before)


def test_quality_scores_match_regularised_gaussian_posterior(spark):
    rng = np.random.default_rng(1)
    n_features = len(STATISTICS)
    classes = [
        rng.normal(0.2, 1.5, (60, n_features)),
        rng.normal(0, 1, (140, n_features)),
    ]
    rows = [
        (label, point.tolist())
        for label, points in enumerate(classes)
        for point in points
    ]
    examples = create_df(
        spark, "label int, statistics array<double>", rows
    ).repartition(4)
    null_rows = create_df(
        spark,
        "label int, statistics array<double>",
        [(1, None), (None, [9.0] * n_features)],
    )
    scored = (
        fit_quality_model(examples.union(null_rows), pooling=0.25, ridge=0.1)
        .score_statistics(examples)
        .collect()
    )

    points = np.array([row.statistics for row in scored])
    class_covs = [np.cov(x.T, bias=True) for x in classes]
    densities = []
    for samples, class_cov in zip(classes, class_covs):
        covariance = (
            0.75 * class_cov
            + 0.25 * (0.3 * class_covs[0] + 0.7 * class_covs[1])
            + 0.1 * np.eye(n_features)
        )
        centred = points - samples.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        densities.append(
            len(samples) * np.exp(-distances / 2) / np.sqrt(np.linalg.det(covariance))
        )
    assert [row.score for row in scored] == pytest.approx(densities[1] / sum(densities))


@pytest.mark.parametrize("label, score", [("0", 0), ("1", 1), ("int(NULL)", 1)])
def test_score_is_constant_with_fewer_than_two_classes(spark, label, score):
    docs = create_documents_df(spark, EDGE_CASE_TEXTS)
    model = fit_quality_model(
        with_statistics(docs).selectExpr("*", f"{label} AS label")
    )
    assert {row.score for row in model.score(docs).collect()} == {score}


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_training_examples_match_with_and_without_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("tillhouse.llm.frames.MAX_BROADCAST_BYTES", broadcast_bytes)
    texts = [(1, "a b"), (1, "a b"), (2, None), (3, "unlabelled"), (None, "no id")]
    docs = create_df(spark, "doc_id bigint, text string", texts).selectExpr(
        "*", "'clash' AS label"
    )
    labels = create_df(
        spark, "doc_id bigint, label int", [(1, 1), (2, 0), (2, 1), (4, 0), (None, 1)]
    )
    stats_by_id = {
        row.doc_id: row.statistics for row in with_statistics(docs).collect()
    }
    expected = [
        (doc_id, label, stats_by_id[doc_id])
        for doc_id, label in [(1, 1), (1, 1), (2, 0), (2, 1)]
    ]
    assert sorted(collect_rows(labelled_statistics(docs, labels))) == expected
    assert labelled_statistics(docs, labels.limit(0)).isEmpty()


def test_factorization_machine_learns_non_additive_interactions(spark):
    # Synthetic XOR-style data: each word is toxic next to one of two group terms and non-toxic next to the other.
    gen = TextGenerator(12)
    pairs = [(gen.randrange(2), gen.randrange(2)) for _ in range(1200)]
    texts = [
        f"{gen.sentence()} {['zorp', 'quib'][word]} {['vex', 'yul'][group]}"
        for word, group in pairs
    ]
    y_true = [int(word == group) for word, group in pairs]
    docs = create_documents_df(spark, texts)
    labels = create_df(
        spark, "doc_id bigint, label int", list(enumerate(y_true))[:1000]
    )
    scored = collect_by_id(
        fit_toxicity_model(docs, labels, TrainingConfig(max_examples=800)).score(docs)
    )
    assert (
        sum(
            (scored[doc_id].score >= 0.5) == y_true[doc_id]
            for doc_id in range(1000, 1200)
        )
        >= 196
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    model = FactorizationMachine(
        np.arange(5), np.array([0.3]), rng.normal(size=5), rng.normal(size=(5, 2))
    )
    docs = [[0, 1, 4], [], [2], [1, 2, 3, 4]]
    labels = np.array([1, 0, 1, 0])
    x = rng.uniform(0.5, 1.5, 4)

    def compute_loss():
        pair_sums = [
            sum(model.factors[a] @ model.factors[b] for a, b in combinations(terms, 2))
            for terms in docs
        ]
        log_odds = (
            model.bias
            + x * [model.weights[terms].sum() for terms in docs]
            + x**2 * pair_sums
        )
        return np.mean(np.logaddexp(0, log_odds) - labels * log_odds)

    gradients = model.gradients(
        Features(np.array(sum(docs, [])), np.array([0, 3, 3, 4, 8]), x), labels
    )
    for params, gradient in zip((model.bias, model.weights, model.factors), gradients):
        for i in range(params.size):
            base_loss = compute_loss()
            params.flat[i] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient.flat[i], abs=1e-4
            )
