"""Read and write the raw zone, the cleansed zone and published tables at any Hadoop URI."""
