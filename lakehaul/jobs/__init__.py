"""End-to-end jobs that read from a source and commit to a lake table."""
