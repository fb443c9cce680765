"""Preparation of text corpora for language-model training.

Each module holds one operator over a documents table (doc_id, text, ...);
``jobs`` applies them to whole tables with production settings.
"""
