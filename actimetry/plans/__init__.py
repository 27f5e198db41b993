"""Analyses and jobs of the three workloads, as DataFrame-to-DataFrame functions."""
