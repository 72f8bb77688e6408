"""Corpus preprocessing for language-model training: cleaning, deduplication, scans, token files and packing.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and follows these
conventions unless documented otherwise:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Every input row gets a result, including rows with a null or duplicate ``doc_id``. When ordering by id,
  nulls sort last.
- Other columns are never read. Operators that return documents pass them through, except that an output column
  overwrites an input column of the same name.
- Empty input produces an empty result with the usual schema.
"""
