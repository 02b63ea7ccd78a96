"""Batch operators over transaction DataFrames (pure ``DataFrame -> DataFrame``)."""
