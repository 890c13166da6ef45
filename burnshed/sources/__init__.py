"""Readers that load raw input tables into cleaned DataFrames."""
