"""Data quality audits, fetch monitoring and cleansed zone maintenance."""
