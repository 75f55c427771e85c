"""Usage, stock-out and service metrics derived from station stock levels."""
