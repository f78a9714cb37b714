"""Fare and flight models. Predictive models train only on data observed before a cutoff."""
