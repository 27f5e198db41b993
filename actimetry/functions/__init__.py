"""Column expressions: UTC clock parts, JSON helpers and map merging."""
