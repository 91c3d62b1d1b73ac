"""Reports on the catalogue's versions, networks, locations and trends over time."""
