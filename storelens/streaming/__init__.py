"""Structured Streaming jobs: the live purchase feed, running daily revenue
from order versions and live hourly category sales."""
