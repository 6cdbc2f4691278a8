"""Test PII detection against reference regexes, and disclosure scoring on a synthetic corpus. All PII is fictional."""

import math
import re

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    create_documents_df,
    sha256,
)
from tillhouse.llm.pii import disclosing_terms, sanitise
from tillhouse.llm.queries import personal_data_report


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    ]
    return 14 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    *"ab1 .-_@+()\n🌿é٣",
    *(
        "jo@mail.example",
        "10.0.0.255",
        "1.2.3.256",
        "0" * 25 + "7.1.1.1",
        "9" * 22,
        "4111 1111 1111 1111",
    ),
    *("4111-1111-1111-1112", "+1 (555) 555-0100", "+30569309025904", "+1 555"),
]


def reference_spans(text):
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(KINDS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(matches)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus with known co-occurrences between terms and identifiers.

    Quillfeather and Xyzzy co-occur with one email address, Anna is common throughout, and Zed co-occurs
    with a phone number only in duplicate documents.
    """
    generator = TextGenerator(13)
    return create_documents_df(
        spark,
        [
            "Say hello to QUILLFEATHER and Anna, not to Quillfeathers. Xyzzy!",
            *(
                f"Note {n}: Anna Quillfeather Xyzzy, Quillfeather@mail.example wrote."
                for n in range(9)
            ),
            *["Call Zed on +1 (555) 555-0100."] * 9,
            *(
                f"Note that Anna wrote quite a lot. {generator.sentence()}"
                for _ in range(181)
            ),
        ],
    )


def test_identifier_spans_match_reference_regexes(spark, tmp_path):
    generator = TextGenerator(14)
    random_texts = (
        "".join(generator.choices(FRAGMENTS, k=size))
        for size in [*range(40)] * 8 + [3000]
    )
    texts = [None, "", "a@b.c_d@e.f", *random_texts]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report = collect_by_id(personal_data_report(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        row, expected = report[doc_id], reference_spans(text)
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("term")
        ] == expected
        assert row.base_sha256 == sha256(",".join(expected))
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            sum(kind in span for span in expected) for kind in KINDS
        ]


def test_disclosure_is_mutual_information_over_information_content(corpus):
    actual = {row.term: row[1:] for row in disclosing_terms(corpus).collect()}
    # Nine of the 200 documents are identical, leaving 192 distinct texts.
    disclosure = pytest.approx(math.log((9 / 10) / (9 / 192)) / -math.log(9 / 192))
    assert actual == {"quillfeather": (disclosure, "qu*"), "xyzzy": (disclosure, "")}


@pytest.mark.parametrize("copied", [[1], [0, 2, 10, 50]])
def test_duplicate_documents_do_not_change_spans(corpus, copied):
    duplicates_df = corpus.filter(col("doc_id").isin(copied)).selectExpr(
        "doc_id + 1000", "text"
    )
    result = collect_by_id(
        sanitise(corpus.union(duplicates_df)).filter("doc_id < 1000")
    )
    assert result[0].spans == [("term", 13, 25), ("term", 58, 63)]
    assert result == collect_by_id(sanitise(corpus))


def test_cooccurrence_is_counted_at_any_distance_and_in_repeated_contexts(spark):
    # Synthetic data: Xyzzy is always far from the email, and Plugh is adjacent to it in only two distinct contexts.
    generator = TextGenerator(15)
    filler = "and so on " * 200
    texts = [
        f"Xyzzy {n} {filler} Plugh jo@mail.example {['so', 'on'][n % 2]}"
        for n in range(6)
    ]
    docs_df = create_documents_df(
        spark, [*texts, *(f"{generator.sentence()} And so on." for _ in range(50))]
    )
    assert {
        row.term: row.disclosure for row in disclosing_terms(docs_df).collect()
    } == {"xyzzy": 1, "plugh": 1}


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_redacts_disclosing_terms_even_when_identifier_is_absent(
    corpus, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("tillhouse.llm.frames.MAX_BROADCAST_BYTES", broadcast_bytes)
    result = collect_by_id(sanitise(corpus.withColumn("original", col("text"))))
    assert (
        result[0].sanitised_text == "Say hello to qu* and Anna, not to Quillfeathers. !"
    )
    assert result[0].spans == [("term", 13, 25), ("term", 58, 63)]
    assert result[1].sanitised_text == "Note 0: Anna qu* , [EMAIL] wrote."
    assert [span.kind for span in result[1].spans] == ["term", "term", "email"]
    assert result[10].sanitised_text == "Call Zed on [PHONE]."
    assert all(
        (row.spans, row.sanitised_text) == ([], row.original)
        for doc_id, row in result.items()
        if doc_id >= 19
    )


def test_handles_long_runs_and_many_identifiers(spark):
    long_runs = ["7" * 200_000, "1 " * 100_000, "a@" + "b." * 50_000 + "c"]
    texts = ["+30569309025904", *long_runs, "é 1.2.3.4 " * 5000, *EDGE_CASE_TEXTS]
    result = collect_by_id(sanitise(create_documents_df(spark, texts)))
    assert result[0].spans == [("phone", 0, 15), ("card", 1, 15)]
    expected = [
        "[PHONE]",
        texts[1],
        texts[2],
        "[EMAIL]",
        "é [IP] " * 5000,
        *(text or "" for text in EDGE_CASE_TEXTS),
    ]
    assert [
        result[doc_id].sanitised_text == text for doc_id, text in enumerate(expected)
    ] == [True] * len(expected)
