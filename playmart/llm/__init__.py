"""Preparing text for training language models: chat rendering, filters,
duplicate removal, language models and tokenization, each as Spark jobs."""
