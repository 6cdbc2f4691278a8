"""Test report parity with plain SQL, the physical plans of JVM-only operators, and each pipeline stage."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tests.helpers import row_multiset, physical_plan, read_table_rows
from tests.llm import test_exact_dedup, test_near_dedup
from tillhouse import plain_sql
from tillhouse.cli import main
from tillhouse.commands import discover_commands
from tillhouse.llm import bpe, queries
from tillhouse.llm.mixing import mix_sources
from tillhouse.sources.scratch import materialize


@pytest.mark.parametrize(
    "report",
    [
        queries.repeated_passage_report,
        queries.near_duplicate_report,
        queries.exact_duplicate_report,
    ],
)
def test_report_matches_plain_sql(spark, sample_shop, report):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_shop}/documents.parquet").create_view("documents")
    result_df = report(spark, sample_shop)
    expected = connection.sql(plain_sql.load_statement(report.__name__))
    assert result_df.columns == expected.columns
    assert row_multiset(result_df) == Counter(expected.fetchall())


@pytest.mark.parametrize(
    "report",
    [
        queries.personal_data_report,
        queries.source_mix_report,
        queries.exact_duplicate_report,
    ],
)
def test_jvm_only_operator_plans_have_no_python_udfs_or_cross_joins(
    spark, sample_shop, monkeypatch, report
):
    plans, write_parquet = [], DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(physical_plan(writer._df))
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(physical_plan(report(spark, sample_shop)))
    assert len(plans) > 1
    assert not [
        node
        for node in ("Python", "InArrow", "InPandas", "Cartesian", "NestedLoop")
        if node in "".join(plans)
    ]


def test_each_stage_consumes_previous_stage_output(spark, sample_shop, monkeypatch):
    stage_dfs = []

    def capture_stage(df, replacing):
        stage_dfs.append(materialize(df))
        return stage_dfs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", capture_stage)
    tokens_df = corpus_pipeline.run(spark, sample_shop)
    filtered, exact_deduped, near_deduped = (
        {row.doc_id: row.text for row in df.collect()} for df in stage_dfs[:3]
    )

    assert set(filtered) == {
        row.doc_id
        for row in queries.quality_scores(spark, sample_shop).collect()
        if row.predicted
    }
    assert set(exact_deduped) == {
        doc_id
        for doc_id, _, _, is_kept, _ in test_exact_dedup.verdicts(filtered)
        if is_kept
    }
    assert set(near_deduped) == {
        group_id
        for _, _, group_id, _ in test_near_dedup.brute_force_groups(exact_deduped)
    }
    assert (
        len(near_deduped)
        < len(exact_deduped)
        < len(filtered)
        < queries.read_documents(spark, sample_shop).count()
    )
    mix = Counter(
        {
            (row.doc_id, near_deduped[row.doc_id]): row.copies
            for row in mix_sources(stage_dfs[2]).collect()
        }
    )
    assert (
        row_multiset(
            bpe.decode(tokens_df, queries.read_vocabulary()).selectExpr(
                "doc_id", "string(decoded)"
            )
        )
        == +mix
    )


def test_reports_run_from_cli(spark, sample_shop, tmp_path):
    main(
        [
            "license_report",
            "--data",
            sample_shop,
            "--result",
            f"{tmp_path}/found.parquet",
        ],
        discover_commands(queries),
    )
    assert {"", "MIT", "Apache-2.0", "GPL-3.0", "CC-BY-NC-4.0"} <= {
        row[1] for row in read_table_rows(tmp_path, "found")
    }
