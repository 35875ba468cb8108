"""Operators that prepare text and embedding corpora for training language models.

The package stands alone: it may use general helpers of the library, and
nothing outside it imports it.
"""
