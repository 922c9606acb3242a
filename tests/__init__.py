"""Library test suite. ``TEST_DATA_DIR`` must point to the folder containing the sample tables."""
