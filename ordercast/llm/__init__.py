"""Corpus preparation for LLM training: filtering, deduplication, pseudonymization, tokenization and archiving.

Row-wise operators append their output columns to the input DataFrame. An input column with the same name as an
output column is overwritten; all other columns are preserved, regardless of name. Near-duplicate detection
returns a narrow DataFrame of ids instead, to avoid shuffling texts and vectors to build the result.
"""
