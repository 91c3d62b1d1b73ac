"""Analyses of how earthquakes relate in space, time and magnitude."""
