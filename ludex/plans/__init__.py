"""Pipelines: the layered catalogue, the writing jobs and the named queries."""
