"""Exact reports on matching, data quality, customer journeys, report extraction and delivery."""
