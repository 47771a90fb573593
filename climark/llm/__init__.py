"""Operators that prepare document collections for training language models."""
