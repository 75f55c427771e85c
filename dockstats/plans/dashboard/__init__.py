"""The tables behind the availability dashboard."""
