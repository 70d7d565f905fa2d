"""Scoring and clustering models trained on the silver and gold layers."""
