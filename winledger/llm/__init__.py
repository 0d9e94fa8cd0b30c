"""Text preprocessing for language model training: extraction, filtering, deduplication, tokenization and packing.

The operators take DataFrames with ``doc_id`` and ``text`` (or ``page_id``, ``url`` and ``html``), or a text
column. Unless their docstrings say otherwise, they follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- IDs are only passed through. They may be null or duplicated, and every input row gets its own result.
- Other columns are never read, regardless of their names. The ``drop_...`` functions return them unchanged.
- Empty input produces an empty result with the usual schema.
"""
