"""Operators that prepare a document corpus for language model training.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. Unless documented otherwise:

- Operators return one row per input row, so empty input produces empty output.
- Null text has no words, lines or matches, and stays null. Texts are never truncated.
- IDs may be null or duplicated. A *document* is an (ID, text) pair: rows with the same pair get
  identical results and count once in document counts. Null IDs sort last.
- Other columns pass through, but output columns replace existing columns with the same name.
"""
