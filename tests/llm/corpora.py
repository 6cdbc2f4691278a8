"""Small test corpora. All texts, including any names, addresses and numbers in them, are synthetic."""

import hashlib
import random
import re

from tests.helpers import create_df

WORD = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "\0",
    "a\0 a a\0\0",
    "no break and em space\u0085next\x1cfile",
    "Écru ÉCRU écru İstanbul 🌿🌿 中文。",
    "line\r\nline\r\nline\n\n\nline",
    "x" * 70_000,
    "la " * 500,
]


def split_words(text):
    return WORD.findall(text or "")


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def create_documents_df(spark, texts):
    """Create a multi-partition documents DataFrame. Ids start at 0 unless `texts` is a dict keyed by id."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_df(spark, "doc_id bigint, text string", list(rows)).repartition(3)


def collect_by_id(df):
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


class TextGenerator(random.Random):
    """Random generator of synthetic words and prose."""

    def words(self, count, vocabulary=5000):
        return [self._word(self.randrange(vocabulary)) for _ in range(count)]

    def sentence(self, n_words=None):
        return " ".join(self.words(n_words or self.randint(6, 14))).capitalize() + "."

    def prose(self, n_lines=4):
        return "\n".join(
            " ".join(self.sentence() for _ in range(3)) for _ in range(n_lines)
        )

    def edited(self, words, n_edits):
        words = list(words)
        for _ in range(n_edits):
            pos = self.randrange(len(words))
            words[pos : pos + self.randrange(2)] = self.words(self.randrange(2))
        return words

    @staticmethod
    def _word(word_id):
        syllables = ("ba", "de", "fi", "go", "ku", "lé", "mo", "nu", "ra", "st")
        return "".join(syllables[int(digit)] for digit in str(word_id))
