"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (or web pages):
finding secrets, repeated passages and near copies, fingerprints, language
and toxicity scores, benchmark leaks, source mixing, token shards and web
archives.  ``jobs`` applies them to whole tables.
"""
