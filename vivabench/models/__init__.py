"""Batch inference with caller-supplied models, and small models trained on the benchmark's own tables."""
