"""Test exact deduplication against a pure-Python reference implementation."""

from collections import defaultdict

import pytest

from tests.helpers import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    sha256,
    split_words,
)
from tillhouse.llm import exact_dedup
from tillhouse.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tillhouse.llm.frames import pack_columns


@pytest.fixture(scope="module")
def texts():
    """Build a skewed corpus: one group with half the rows, texts sharing a long prefix, and small groups."""
    gen = TextGenerator(5)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            gen.choice(["the same text", "thesame\ttext ", " the same text\n"])
            for _ in range(1500)
        ),
        *(
            "é" * 100 + gen.choice(["", " "]) + str(gen.randrange(300))
            for _ in range(700)
        ),
        *(
            gen.choice([" ", "", "\r\n"]).join(gen.words(2, vocabulary=20))
            for _ in range(800)
        ),
    ]
    return dict(zip(gen.sample(range(-5000, 5000), len(texts)), texts))


def verdicts(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups["".join(split_words(text))].append((-len(text or ""), doc_id))
    canonical_ids = {content: min(group)[1] for content, group in groups.items()}
    return sorted(
        (
            doc_id,
            canonical_ids[content],
            len(group),
            doc_id == canonical_ids[content],
            sha256(content),
        )
        for content, group in groups.items()
        for _, doc_id in group
    )


def test_keeps_longest_text_then_lowest_id(spark, texts):
    assert sorted(
        collect_rows(exact_duplicates(create_documents_df(spark, texts)))
    ) == verdicts(texts)


def test_drop_duplicates_leaves_retained_rows_unchanged(spark, texts):
    expected = [
        (doc_id, texts[doc_id])
        for doc_id, _, _, is_kept, _ in verdicts(texts)
        if is_kept
    ]
    assert (
        sorted(collect_rows(drop_exact_duplicates(create_documents_df(spark, texts))))
        == expected
    )


def test_skewed_duplicate_group_is_split_across_ranges(spark, texts):
    runs = exact_dedup._sorted_runs(
        create_documents_df(spark, texts).select(pack_columns(["doc_id"]), "*"),
        keep_text=False,
    )
    assert (
        max(count for _, count in collect_rows(runs.groupBy("range").count()))
        < len(texts) / 4
    )
