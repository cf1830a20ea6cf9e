"""Preparing text for training language models: cleaning, scoring,
de-duplicating, mixing, formatting and tokenizing whole corpora."""
