"""End-to-end jobs: read the tables under a folder, run operators, optionally write results."""
