"""Operators that prepare text, token and vector corpora for model training."""
