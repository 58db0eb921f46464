"""Interpretation and error analysis of the stored model, computed over all stones."""
