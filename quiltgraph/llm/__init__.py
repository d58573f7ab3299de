"""Preparation of text corpora for training language models: operators over document tables."""
