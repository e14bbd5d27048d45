"""Preparing text corpora for language-model training: filters, de-duplication, tokens, shards, archives."""
