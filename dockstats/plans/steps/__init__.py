"""Individual pipeline steps, exposed separately to help trace how a value was derived."""
