"""Preparing text corpora for language-model training.

Each module holds one operator over a DataFrame of documents, conversations or vectors:
tokenising, chat formatting, source mixing, toxicity and quality scoring, language
identification, fingerprints, and removal of repeated lines, near-duplicate documents and
near-duplicate vectors.
"""
