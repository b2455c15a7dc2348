"""Uptime, runs and outages."""
