"""Streaming jobs that incrementally update stored results as responses and messages arrive.

Each run processes all input that has arrived since the last run on the same store, then stops.
Results do not depend on batching, arrival order, redelivery or restarts.
"""
