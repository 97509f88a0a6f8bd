"""Operators and a pipeline that prepare text corpora for training language models."""
