"""Text corpus preprocessing for LLM training: filtering, deduplication, redaction, archiving and tokenization.

Nothing else in the library depends on this package.
"""
