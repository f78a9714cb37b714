"""Streaming jobs that incrementally update tables from raw responses and cleansed rows.

Data can arrive days late, so no job uses a watermark: each converges to the result of its batch
counterpart regardless of arrival order. Every job can be stopped at any point and restarted.
"""
