"""Preparing text corpora for training language models: filtering, deduplication, scoring and tokenizing.

Every operator takes and returns DataFrames, and all share the input rules of :mod:`hazecast.llm.frames`.
Nothing else in the library depends on this package.
"""
