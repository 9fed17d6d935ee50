"""Operators that prepare text for language-model training.

Each module holds one operator: a general DataFrame function and the job that
applies it to the ``documents`` (or ``embeddings``) table of a data folder.
"""
