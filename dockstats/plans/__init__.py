"""Jobs and reports, organized by subject.

Each module has two layers. Functions named with a verb take DataFrames, plus a warehouse if they
write output. Entry points that take `(spark, data_dir)` run one of those on a data directory; if
the job writes output, they pass it a scratch warehouse and return the data it wrote.

Each `.sql` file is an independent reference query, used to test the function of the same name.
"""
