"""Geospatial analysis of availability by area and across neighbouring stations."""
