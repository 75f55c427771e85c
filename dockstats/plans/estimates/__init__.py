"""Fast approximate queries based on sketches and samples, with stated error bounds."""
