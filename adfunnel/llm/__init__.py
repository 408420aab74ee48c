"""Operators that prepare text corpora for training language models.

Nothing outside this subpackage imports it, so it can be left out of an installation.
"""
