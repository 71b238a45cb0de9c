"""Pipelines and reports composed from the operators; each takes and returns DataFrames."""
