"""Text corpus preprocessing for LLM training: filtering, deduplication, sanitisation, tokenization and packing.

Nothing else in the library imports this package. It requires `xxhash` and `tokenizers` on the executors.
"""
