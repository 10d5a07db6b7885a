"""Spark-native warehouse for hourly weather and solar-production time series.

Raw weather payloads and collector readings are merged into a long bronze table,
pivoted into an hourly silver model, and published as a small star schema (time and
location dimensions plus an hourly fact) with declared data-quality checks. Site
telemetry feeds daily production, a next-day production forecast and its error
metrics. Every step is an ordinary DataFrame plan, so the same code runs on a laptop
and on a large cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
