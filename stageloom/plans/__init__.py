"""Job configuration, pipeline stages and commit ordering."""
