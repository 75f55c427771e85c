"""Text corpus preprocessing for language model training.

Each operator has its own module, and `queries` applies them to a data directory. All operators
follow these conventions, in addition to those in their own docstrings:

- An operator reads only the specified columns, so other columns may have any name. Filters
  preserve all input columns.
- Texts are read in full. A task holds a few megabytes of text at a time, or a single larger text.
- Empty input produces an empty result with the usual schema.
- Intermediate results are materialized under `spark.checkpoint.dir` and survive executor loss.

Nothing else in the library imports this package.
"""
