"""Operators for preparing text corpora: tokens, personal data, languages, duplicates, shards."""
