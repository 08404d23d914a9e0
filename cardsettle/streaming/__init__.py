"""Structured Streaming jobs: continuous staging of the feed and the alerts and running
totals that follow it."""
