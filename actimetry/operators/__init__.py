"""Reusable DataFrame operators: ranking, extremes, shares, histograms and profiles."""
