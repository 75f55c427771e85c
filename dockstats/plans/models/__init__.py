"""Forecasts and statistical models of station stock."""
