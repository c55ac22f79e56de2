"""End-to-end jobs: loads into the typed tables and the two reports."""
