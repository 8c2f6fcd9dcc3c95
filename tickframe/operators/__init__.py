"""DataFrame-to-DataFrame operators: bars, series, indicators and reports."""
