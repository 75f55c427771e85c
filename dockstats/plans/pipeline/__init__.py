"""Pipelines that build the availability table from landed documents and maintain it."""
