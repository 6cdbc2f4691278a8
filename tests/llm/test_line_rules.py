"""Test per-document counts against a brute-force reference, and each line rule on synthetic violations."""

from collections import Counter

import pytest

from tests.helpers import read_table_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    create_documents_df,
    split_words,
)
from tillhouse.llm.line_rules import clean_lines
from tillhouse.llm.queries import line_rule_report

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
FAILING_LINES = {
    "a heading that never ends": "punctuation",
    "BUY!! NOW!! CHEAP$$$ DEALS.": "punctuation",
    "Home | Our products | Jobs | Help.": "navigation",
    "Read more...": "navigation",
    "This site uses cookies to serve you.": "boilerplate",
}


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


@pytest.fixture(scope="module")
def report(spark, sample_shop):
    return collect_by_id(line_rule_report(spark, sample_shop))


def test_counts_match_brute_force(spark, sample_shop, report):
    gen = TextGenerator(8)
    noise = [
        "".join(gen.choices([*"aé#  \n\r", "b" * 9], k=size))
        for size in range(0, 400, 4)
    ]
    texts = [*EDGE_CASE_TEXTS, *noise, gen.sentence(49), gen.sentence(50)]
    for row in clean_lines(create_documents_df(spark, texts)).collect():
        assert tuple(row[name] for name in COUNTS) == reference_counts(row.text)
        assert not (row.kept and row.base_failed)
    for doc_id, text in read_table_rows(sample_shop, "documents", "doc_id", "text"):
        assert tuple(report[doc_id][name] for name in COUNTS) == reference_counts(text)


def test_removes_failing_lines_and_preserves_surrounding_text(spark):
    prefix = TextGenerator(9).prose(2)
    suffix = TextGenerator(10).prose(2) + "\n\nWow!\n这是一个句子。"
    rule_by_line = FAILING_LINES | {prefix.partition("\n")[0]: "boilerplate"}
    cleaned = collect_by_id(
        clean_lines(
            create_documents_df(
                spark, [f"{prefix}\n{line}\n{suffix}" for line in rule_by_line]
            )
        )
    )
    for doc_id, (line, rule) in enumerate(rule_by_line.items()):
        row = cleaned[doc_id]
        assert (row.cleaned_text, row.kept) == (f"{prefix}\n{suffix}", True)
        assert (row[f"n_{rule}_lines"], row.n_lost_words) == (1, len(split_words(line)))


def test_rejects_document_when_over_half_its_words_are_removed(spark):
    gen = TextGenerator(11)
    texts = [
        gen.sentence(60) + "\n" + " ".join(gen.words(n_removed))
        for n_removed in (60, 61)
    ]
    assert [
        row.kept
        for row in clean_lines(create_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    ] == [True, False]


def test_rules_agree_with_quality_labels_when_base_checks_pass(sample_shop, report):
    labels = read_table_rows(sample_shop, "labels", "doc_id", "quality")
    matches = [
        report[doc_id].kept == label
        for doc_id, label in labels
        if not report[doc_id].base_failed
    ]
    assert sum(matches) >= 0.99 * len(matches)
