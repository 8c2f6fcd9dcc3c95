"""Inputs and outputs: stored tables, the bar feed, sinks and databases."""
