"""Input readers and storage for tables and files."""
