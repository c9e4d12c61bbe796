"""Analyses implemented as functions that transform event DataFrames into result DataFrames."""
