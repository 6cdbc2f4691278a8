"""Corpus preparation for language model training: deduplication, filtering, mixing and tokenization.

Every operator takes a DataFrame of documents with a bigint `doc_id` and a string `text`. Unless its
docstring says otherwise:

- Null text is treated as empty, and text is never truncated.
- A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
- Each input row produces one output row, including duplicates and rows with a null id. Empty input produces
  an empty result with the usual output schema.
- Other columns pass through unchanged, including nulls. A column with the same name as an output column is replaced.
"""
