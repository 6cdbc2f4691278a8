"""Build a tokenised training mix from raw documents: `python corpus_pipeline.py DATA_FOLDER RESULT_PATH`.

Each stage takes the session, the previous stage's output, and the data directory. All but the last preserve the
input columns, regardless of their names and including nulls. Every stage processes texts of any length without
truncation, treats null text as empty, and returns an empty DataFrame for empty input.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import bpe
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.frames import pack_columns
from tillhouse.llm.mixing import mixed_documents
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.quality import fit_quality_model, labelled_statistics
from tillhouse.llm.queries import (
    QUALITY_THRESHOLD,
    read_documents,
    read_vocabulary,
    training_labels,
)
from tillhouse.session import build_session
from tillhouse.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in `sf_dir`.

    Duplicate rows are kept or dropped together. If no document is labelled low quality, all rows are kept.
    """
    training_df = labelled_statistics(
        read_documents(spark, sf_dir), training_labels(spark, sf_dir, "quality")
    )
    scored_df = fit_quality_model(training_df).score(
        docs.select(pack_columns(docs.columns), "text")
    )
    return scored_df.filter(scored_df["score"] >= QUALITY_THRESHOLD).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate ignoring whitespace, including blank texts and identical rows. Keep the longest, then lowest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the single lowest-id row of each near-duplicate group. Documents without words are never duplicates."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target weight. Drop documents without words."""
    return mixed_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `n_tokens` and `token_ids` in every row, including duplicates."""
    return bpe.encode(docs, read_vocabulary(), offsets=False).drop("text")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("byte_level_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared checkpoint directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), replacing=docs)
    return docs


if __name__ == "__main__":
    data_dir, result_path = sys.argv[1:]
    run(build_session("corpus pipeline"), data_dir).write.parquet(result_path)
