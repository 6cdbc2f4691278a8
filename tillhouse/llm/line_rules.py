"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too many words.

Runs as a single map with no shuffle. Duplicate words and lines are detected per document using 64-bit hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.frames import Columns, valid_utf8_text, with_batch_computed_columns
from tillhouse.llm.texts import (
    NgramHasher,
    Spans,
    TextBuffer,
    build_binary_array,
    interval_mask,
    concat_segments,
    sizes_to_offsets,
    flag_duplicates,
    segment_sums,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# Punctuation that ends a sentence or introduces a list in Latin, Arabic, Devanagari or East Asian scripts.
SENTENCE_END = r"""[.!?:…؟।]["'”’»)\]]*(\s|$)|[。！？]"""
# Separators between menu or breadcrumb entries.
MENU_SEPARATOR = r"\s(\||>|>>|›|·|•|::)\s"
# Lines that contain only a link or button label.
MENU_LABEL = (
    r"(?i)^\W*(home|menu|search|next|previous|log ?in|log ?out|sign (in|up|out)|read more|back to top"
    r"|skip to (main )?content|share|print|contact us|about us)\W*$"
)
# Phrases common in consent banners, footers and placeholder text.
BOILERPLATE = (
    r"(?i)all rights reserved|terms of (use|service)|privacy policy|cookie policy|uses? (of )?cookies"
    r"|enable javascript|javascript is (disabled|required)|subscribe to our newsletter|lorem ipsum"
)

_RESULT_DDL = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, n_lines bigint, n_punctuation_lines bigint, n_navigation_lines bigint,
    n_boilerplate_lines bigint, n_lost_words bigint, cleaned_text string"""


@dataclass(frozen=True)
class LineRules:
    """Thresholds and boilerplate pattern used by `clean_lines`."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 50
    max_marks_per_word: float = 0.5
    max_words_per_menu_entry: int = 4
    max_boilerplate_words: int = 40
    boilerplate: str = BOILERPLATE


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add `cleaned_text` (the text with failing lines removed) and `kept` (whether the document passes).

    A non-blank line fails

    - the punctuation rule if it has no sentence terminator, or if its count of symbols and exclamation marks
      exceeds both one and `max_marks_per_word` per word;
    - the navigation rule if it is a link label, or consists of short entries between menu separators;
    - the boilerplate rule if it duplicates an earlier line, or is short and contains a boilerplate phrase.

    `n_punctuation_lines`, `n_navigation_lines` and `n_boilerplate_lines` count these failures among the `n_lines`
    non-blank lines, and `n_lost_words` counts the words removed. A document is `kept` unless it loses more than
    `max_lost_percent` of its `n_words` or is `base_failed`: it has fewer than `min_words` words, or more than
    `max_repeat_percent` of them are in repeated trigrams (`n_repeat_words`). Also adds `word_chars` (the number
    of code points in words), `n_symbols` and `n_dup_lines`. All metrics are computed on the original text.

    Null, empty and blank texts have zero counts and are not kept. Texts are never truncated, and each row is
    evaluated independently, including duplicates. Input columns are preserved unless an output column has the
    same name. Empty input returns an empty DataFrame.
    """
    return with_batch_computed_columns(
        docs,
        valid_utf8_text(),
        lambda batch: _apply_line_rules(TextBuffer(batch), rules),
        _RESULT_DDL,
    )


def count_repeated_window_words(words: Spans, word_hashes: np.ndarray) -> np.ndarray:
    """For each text, count the words covered by a trigram that occurs more than once in that text."""
    ngram_starts, _ = words.windows(REPEAT_WINDOW)
    is_repeated, _ = flag_duplicates(
        NgramHasher(word_hashes).hashes(ngram_starts, REPEAT_WINDOW),
        words.owners[ngram_starts],
    )
    return segment_sums(
        interval_mask(
            ngram_starts[is_repeated],
            ngram_starts[is_repeated] + REPEAT_WINDOW,
            len(word_hashes),
        ),
        words.offsets,
    )


def _apply_line_rules(texts: TextBuffer, rules: LineRules) -> Columns:
    words, lines = texts.words(), texts.lines()
    line_bounds = np.append(lines.starts, len(texts.data))
    line_texts = build_binary_array(texts.data, line_bounds).view(pa.large_string())
    words_per_line = np.diff(np.searchsorted(words.starts, line_bounds))
    symbol_mask = texts.any_of(SYMBOLS)
    is_duplicate = flag_duplicates(texts.hashes(lines), lines.owners)[1] & (
        words_per_line > 0
    )

    marks_per_line = texts.count(symbol_mask | texts.any_of(b"!"), line_bounds)
    failures = _flag_rule_failures(
        line_texts, words_per_line, marks_per_line, is_duplicate, rules
    )
    keep_mask = ~np.logical_or.reduce(list(failures.values()))
    cleaned_texts = concat_segments(
        line_texts.filter(keep_mask), sizes_to_offsets(keep_mask)[lines.offsets], trim=1
    )
    n_lost_words = segment_sums(words_per_line * ~keep_mask, lines.offsets)

    n_repeat_words = count_repeated_window_words(words, texts.hashes(words))
    base_failed = (words.counts < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * words.counts
    )
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(words.ends - words.starts, words.offsets)
        - texts.count(texts.continuations()),
        "n_symbols": texts.count(symbol_mask),
        "n_dup_lines": segment_sums(is_duplicate, lines.offsets),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed
        & (words.counts > 0)
        & (100 * n_lost_words <= rules.max_lost_percent * words.counts),
        "n_lines": segment_sums(words_per_line > 0, lines.offsets),
        **{
            f"n_{rule}_lines": segment_sums(failed, lines.offsets)
            for rule, failed in failures.items()
        },
        "n_lost_words": n_lost_words,
        "cleaned_text": cleaned_texts,
    }


def _flag_rule_failures(
    lines: pa.Array,
    words_per_line: np.ndarray,
    marks_per_line: np.ndarray,
    is_duplicate: np.ndarray,
    rules: LineRules,
) -> dict[str, np.ndarray]:
    """Return a boolean mask of failing lines for each rule."""

    def matches(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)

    n_separators = pc.count_substring_regex(lines, MENU_SEPARATOR).to_numpy()
    is_menu = (n_separators > 0) & (
        words_per_line - n_separators
        <= rules.max_words_per_menu_entry * (n_separators + 1)
    )
    is_symbol_heavy = (marks_per_line > 1) & (
        marks_per_line > rules.max_marks_per_word * words_per_line
    )
    return {
        "punctuation": (words_per_line > 0)
        & (is_symbol_heavy | ~matches(SENTENCE_END)),
        "navigation": is_menu | matches(MENU_LABEL),
        "boilerplate": is_duplicate
        | (words_per_line <= rules.max_boilerplate_words) & matches(rules.boilerplate),
    }
