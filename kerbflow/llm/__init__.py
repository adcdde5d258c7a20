"""Text preprocessing for language-model training: filtering, scanning, deduplication, tokenization and packing.

Operators take a DataFrame with the columns `doc_id` and `text`. Unless documented otherwise:

- Null text is treated as empty. Texts are never truncated, regardless of length.
- Every input row is processed, even if its `doc_id` is null or duplicated. Rows with the same
  `doc_id` and `text` produce the same result.
- Other columns are never read, regardless of name. Reporting operators omit them, and operators
  that filter or rewrite documents pass them through; only `n_chars` is updated when the text changes.
- Empty input produces an empty result with the usual schema.
"""
