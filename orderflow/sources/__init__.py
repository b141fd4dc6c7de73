"""Readers: typed order archives, CSV order files (batch and stream), landing lines."""
