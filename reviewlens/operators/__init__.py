"""Analyses and recommenders as functions from DataFrames to a DataFrame."""
