"""Table schemas and readers, snapshot folders and feed fetching."""
