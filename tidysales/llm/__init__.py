"""Preparation of text corpora for language-model training: filters, joins, tokens and archives."""
