"""Dataset-agnostic utilities for processing large and skewed data."""
