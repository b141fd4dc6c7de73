"""Operators that prepare text corpora: quality, deduplication, tokens, archives and extraction."""
