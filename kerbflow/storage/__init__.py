"""Utilities for the cluster's shared storage: scratch space and tables with atomic commits."""
