"""Preparing text for training language models, as Spark jobs."""
