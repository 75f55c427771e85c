"""Recommendations for bike rebalancing and station investment."""
