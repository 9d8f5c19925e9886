"""Library tests. `TEST_DATA_DIR` must point to the directory with the billing dataset at several scale factors."""
