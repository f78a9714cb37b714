"""Ingestion of API responses into the raw zone and the five cleansed tables."""
