"""Dashboard data layer: the question menu, filters, totals and map sample."""
