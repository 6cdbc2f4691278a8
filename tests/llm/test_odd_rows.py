"""Test every operator and stage on empty input, nulls, long texts, duplicate rows and column name collisions."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, lit

from corpus_pipeline import STAGES
from tests.helpers import create_df
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator
from tillhouse.llm import bpe
from tillhouse.llm.exact_dedup import exact_duplicates
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.line_rules import clean_lines
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.near_dedup import near_duplicate_groups
from tillhouse.llm.pii import sanitise
from tillhouse.llm.quality import fit_quality_model, with_statistics
from tillhouse.llm.queries import read_vocabulary
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.llm.toxicity import TrainingConfig, fit_toxicity_model

REPEATED = TextGenerator(1).prose()
NAMELESS = TextGenerator(2).prose()
ROWS = [
    *(
        (doc_id, text, None if doc_id % 2 else "a")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ),
    (-(2**63), TextGenerator(3).prose(5000), "b"),
    *[(77, REPEATED, "b")] * 3,
    (None, NAMELESS, "a"),
    (None, None, None),
]
INTERNAL_COLUMN_NAMES = [
    "row",
    "key",
    "check",
    "content",
    "range",
    "node",
    "weight",
    "draw",
    "found",
    "count",
    "a.b",
    "`x",
]


def quality(docs):
    return fit_quality_model(
        with_statistics(docs).withColumn("label", col("doc_id") % 2)
    ).score(docs)


def toxicity(docs):
    return fit_toxicity_model(
        docs, docs.selectExpr("doc_id", "doc_id % 2 AS label"), TrainingConfig(steps=5)
    ).score(docs)


def round_trip(docs):
    vocabulary = read_vocabulary()
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary)


# Maps each operator to one of its output columns.
OPERATORS = {
    remove_repeated_passages: "n_removed",
    near_duplicate_groups: "n_shingles",
    round_trip: "n_tokens",
    scan_licenses: "licenses",
    quality: "score",
    toxicity: "score",
    sanitise: "sanitised_text",
    clean_lines: "kept",
    mix_sources: "taken",
    exact_duplicates: "group_size",
}


@pytest.fixture(scope="module")
def odd(spark):
    extra_cols = [
        *INTERNAL_COLUMN_NAMES,
        *{name.upper() for name in OPERATORS.values()},
    ]
    df = create_df(
        spark, "doc_id bigint, text string, source string", ROWS
    ).repartition(2)
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in extra_cols),
        lit(None).cast("int").alias("lang")
    )


@pytest.fixture(scope="module")
def outcomes(spark, odd, sample_shop):
    """Yield futures of (dtypes, rows) for every operator and stage, on edge-case input and on empty input."""
    stages = {
        name: lambda docs, stage=stage: stage(spark, docs, sample_shop)
        for name, stage in STAGES
    }

    def run_step(step, docs):
        result = stages.get(step, step)(docs)
        return result.dtypes, result.collect()

    with ThreadPoolExecutor(6) as pool:
        input_dfs = odd, odd.filter("doc_id = 1234")
        yield {
            step: [pool.submit(run_step, step, docs) for docs in input_dfs]
            for step in [*OPERATORS, *stages]
        }


@pytest.mark.parametrize("step", [*OPERATORS, *dict(STAGES)])
def test_empty_input_returns_empty_result_with_same_schema(outcomes, step):
    (dtypes, _), empty_result = (future.result() for future in outcomes[step])
    assert empty_result == (dtypes, [])


@pytest.mark.parametrize("step", [*OPERATORS, *dict(STAGES)])
def test_extra_columns_pass_through_without_duplicate_names(outcomes, step):
    dtypes, rows = outcomes[step][0].result()
    assert len({name.lower() for name, _ in dtypes}) == len(dtypes)
    assert rows and all(
        row[name] == "mine" and row.lang is None
        for row in rows
        for name in INTERNAL_COLUMN_NAMES
    )


@pytest.mark.parametrize("operator", OPERATORS)
def test_every_row_has_result_and_duplicate_rows_match(outcomes, operator):
    _, rows = outcomes[operator][0].result()
    values = [(row.doc_id, row[OPERATORS[operator]]) for row in rows]
    assert Counter(doc_id for doc_id, _ in values) == Counter(row[0] for row in ROWS)
    assert all(value not in (None, "mine") for _, value in values)
    assert len({str(value) for doc_id, value in values if doc_id == 77}) == 1
    assert (
        dict(values)[EDGE_CASE_TEXTS.index(None)]
        == dict(values)[EDGE_CASE_TEXTS.index("")]
    )


@pytest.mark.parametrize("name", [name for name, _ in STAGES[:-1]])
def test_stage_preserves_schema_and_row_values(outcomes, odd, name):
    dtypes, rows = outcomes[name][0].result()
    assert dtypes == odd.dtypes
    assert {tuple(row)[:3] for row in rows} <= set(ROWS)


@pytest.mark.parametrize(
    "name, wordless", [("exact_dedup", 1), ("ngram_jaccard_join", 4)]
)
def test_dedup_stage_keeps_one_row_per_duplicate_group(outcomes, name, wordless):
    _, rows = outcomes[name][0].result()
    text_counts = Counter((row.text or "").strip() for row in rows)
    assert (text_counts[REPEATED], text_counts[NAMELESS], text_counts[""]) == (
        1,
        1,
        wordless,
    )
