"""Reading, validating, ingesting and writing panel tables."""
