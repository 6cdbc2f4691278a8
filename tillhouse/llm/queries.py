"""Reports that apply each corpus operator to a data directory's `documents` table, with one row per document.

Texts and token lists are reported as SHA-256 digests, so that two runs can be compared cheaply.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from tillhouse.llm import bpe
from tillhouse.llm.exact_dedup import exact_duplicates
from tillhouse.llm.identifiers import KINDS
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.line_rules import clean_lines
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.near_dedup import near_duplicate_groups
from tillhouse.llm.pii import TERM_KIND, sanitise
from tillhouse.llm.quality import fit_quality_model, with_statistics
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.llm.toxicity import fit_toxicity_model
from tillhouse.operators.balance import skew_join
from tillhouse.schema import Field, Kind, Table
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import DataDir, Shop

# Columns required by every operator. Any additional columns in either table are also read.
DOCUMENTS = Table(
    "documents", (Field("doc_id", Kind.ID), Field("text", Kind.TEXT, nullable=True))
)
LABELS = Table("labels", (Field("doc_id", Kind.ID),))

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5

# Each classifier's holdout set, excluded from training so that it can be used to evaluate accuracy.
_HOLDOUT_FILTERS = {
    "quality": "coalesce(crc32(string(doc_id)) % 4 = 2, false)",
    "toxic": "coalesce(crc32(string(doc_id)) % 5 = 0, false)",
}


def read_documents(spark: SparkSession, folders: DataDir) -> DataFrame:
    """Read the `documents` table from the first folder that contains it."""
    return spark.read.parquet(Shop(spark, folders).path(DOCUMENTS))


def training_labels(spark: SparkSession, folders: DataDir, name: str) -> DataFrame:
    """Read distinct (`doc_id`, `label`) pairs from column `name` of the `labels` table, excluding the holdout set."""
    labels = spark.read.parquet(Shop(spark, folders).path(LABELS)).filter(
        f"NOT {_HOLDOUT_FILTERS[name]}"
    )
    return labels.select("doc_id", col(name).alias("label")).distinct()


def read_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual byte-level BPE vocabulary from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return bpe.Vocabulary.read(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def repeated_passage_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report each document's count of words in previously seen 20-word windows and a digest of the remaining text."""
    deduplicated_df = remove_repeated_passages(_read_texts(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", _digest("kept_text").alias("kept_sha256")
    )


def near_duplicate_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report each document's near-duplicate group and link count, at Jaccard similarity 0.8 over five-word shingles."""
    return near_duplicate_groups(_read_texts(spark, data_dir), count_links=True)


def exact_duplicate_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Map each document to the canonical document among those with the same text, ignoring whitespace differences."""
    return exact_duplicates(_read_texts(spark, data_dir))


def token_round_trip(
    spark: SparkSession, data_dir: DataDir, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of the token ids and the decoded bytes."""
    return bpe.round_trip(
        _read_texts(spark, data_dir), read_vocabulary(tokenizer_dir)
    ).select(
        "doc_id",
        "n_tokens",
        _digest("packed_ids").alias("ids_sha256"),
        _digest("decoded").alias("decoded_sha256"),
    )


def license_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report each document's detected licences, the coverage of its best match, and the spans of all matches."""
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        size("matches").cast("bigint").alias("n_matches"),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("coverage"),
        _format_spans(col("matches"), "license").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Predict each document's probability of being high quality, using a model fitted on the training split."""
    features_df = materialize(
        with_statistics(_read_texts(spark, data_dir)).drop("text")
    )
    model = fit_quality_model(
        skew_join(features_df, training_labels(spark, data_dir, "quality"), "doc_id")
    )
    return _select_predictions(
        model.score_statistics(features_df), "quality", QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Predict each document's probability of being toxic, using a model fitted on the training split."""
    docs = _read_texts(spark, data_dir)
    model = fit_toxicity_model(docs, training_labels(spark, data_dir, "toxic"))
    return _select_predictions(model.score(docs), "toxic", TOXICITY_THRESHOLD)


def personal_data_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report each document's identifier counts by kind, all its PII spans, and a digest of its sanitised text."""
    spans = col("spans")
    return sanitise(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in KINDS
        ),
        _digest(
            _format_spans(
                F.filter(spans, lambda span: span["kind"] != TERM_KIND), "kind"
            )
        ).alias("base_sha256"),
        _format_spans(spans, "kind").alias("spans"),
        _digest("sanitised_text").alias("sanitised_sha256"),
    )


def line_rule_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report each document's word, symbol and repetition counts, failing lines per rule, and whether it is kept."""
    cleaned_df = clean_lines(_read_texts(spark, data_dir))
    return cleaned_df.withColumn("cleaned_sha256", _digest("cleaned_text")).drop(
        "text", "cleaned_text"
    )


def source_mix_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report how many words each document contributes to a mix with sources weighted 5, 2 and 1 in turn."""
    return mix_sources(
        read_documents(spark, data_dir).select("doc_id", "text", "source")
    ).drop("source")


def _read_texts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _digest(value: Column | str) -> Column:
    return sha2(value, 256)


def _format_spans(spans: Column, label_field: str) -> Column:
    return array_join(
        transform(
            spans,
            lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
        ),
        ",",
    )


def _select_predictions(scored_df: DataFrame, name: str, threshold: float) -> DataFrame:
    prediction_expr = f"int(score >= {threshold}D) AS predicted"
    return scored_df.selectExpr(
        "doc_id", f"{_HOLDOUT_FILTERS[name]} AS held_out", "score", prediction_expr
    )
