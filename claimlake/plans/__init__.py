"""Compositions of operators: Silver, Gold, studies, quality, reports, history."""
