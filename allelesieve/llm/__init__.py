"""Operators that prepare text, chat and embedding corpora for training language models."""
