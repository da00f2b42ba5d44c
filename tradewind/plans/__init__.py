"""Composed analyses: marts, reports, exploratory statistics, clustering and the daily refresh."""
