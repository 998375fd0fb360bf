"""Warehouse models: typed staging views, the star schema and the reports built on it."""
