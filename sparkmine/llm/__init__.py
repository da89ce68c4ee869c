"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column; some also require
``lang`` and ``source``. Embedding operators take ``vec_id`` and ``embedding`` columns. All operators follow these
conventions, and their docstrings describe any operator-specific behavior:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- An operator that adds columns overwrites input columns with the same names and leaves all others unchanged.
  A filter returns exactly the columns of its input.
- Results do not depend on how the input is partitioned.
"""
