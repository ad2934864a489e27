"""Operators that prepare text for language-model training, run as Spark jobs."""
