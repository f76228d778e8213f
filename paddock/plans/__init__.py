"""Composed jobs: the scheduled refreshes and the named queries over a data folder."""
