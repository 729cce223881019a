"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents (or of embedding
vectors). The rest of the library does not depend on this subpackage.
"""
