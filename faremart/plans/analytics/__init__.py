"""Analyses of fares, fare histories, operations and the route network over the cleansed tables."""
