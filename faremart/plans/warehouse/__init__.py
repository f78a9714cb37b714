"""Build the star schema and its five reports from the cleansed tables."""
