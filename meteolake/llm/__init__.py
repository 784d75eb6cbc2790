"""Operators for preparing text corpora: scoring, deduplication, decontamination and tokens."""
