"""Batch jobs that load and maintain the stored catalogue. All are safe to rerun if interrupted."""
