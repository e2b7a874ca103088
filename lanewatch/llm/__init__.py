"""Preparing text corpora for language-model training: duplicates, quality,
toxicity, secrets, mixing, tokens and vector search.  Nothing else in the
library depends on this subpackage.
"""
