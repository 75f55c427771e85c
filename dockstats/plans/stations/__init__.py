"""The station dimension and its history."""
