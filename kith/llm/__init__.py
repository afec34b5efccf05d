"""Preparation of text corpora for training language models.

Nothing else in the package imports this subpackage.
"""
