"""Operators that prepare text corpora for language-model training.

Every module holds one operator with its own general interface, plus the ready
query that applies it to the standard ``documents``, ``embeddings`` or
``conversations`` table of a folder. Nothing else in the library needs this
subpackage.
"""
