"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents or web pages:
exact and near deduplication, repeated-passage removal, benchmark
decontamination, language identification, source mixing, main-text
extraction, URL filtering, pseudonyms for personal data and the derivation of
text records from web archives.  ``queries`` has the ready-made jobs.
"""
