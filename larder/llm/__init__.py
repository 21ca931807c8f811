"""Preparing a text corpus for language-model training: filters, scans, deduplication, packing."""
