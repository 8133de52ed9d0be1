"""Text preprocessing for language model training: filtering, deduplication, search, mixing and packing.

Each document operator takes a DataFrame with `doc_id` and `text`. To avoid name collisions, it returns only
`doc_id` and its own output columns; list any passthrough columns in `carry`. Texts are never truncated, and
empty input produces an empty result with the same output schema.
"""
