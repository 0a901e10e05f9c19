"""Monitoring reports for load runs and the history API."""
