"""Text preprocessing for language-model training: filtering, deduplication, tokenization and packing.

Operators take DataFrames with ``doc_id`` and ``text`` columns; ``queries`` applies them to whole tables.
Nothing outside this package depends on it.
"""
