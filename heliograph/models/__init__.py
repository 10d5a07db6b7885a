"""Warehouse models: bronze, the silver hourly pivot, the gold star schema."""
