"""The 26 standard questions about the cleaned catalogue, one module per topic.

Each question is a query function over the cleaned catalogue. Its corresponding job runs the same
query directly from the raw input, for use without a loaded table. Rows are not deduplicated, and
top-N queries break ties on additional columns, so results never depend on row order.
"""
