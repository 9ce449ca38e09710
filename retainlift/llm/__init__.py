"""Preparing text and embeddings for training language models, as Spark jobs."""
