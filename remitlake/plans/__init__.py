"""Composed jobs: loads, warehouse refresh, views, reports and monitoring."""
