"""Ready-to-run jobs that bind the library's transformations to input and output locations.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take
``output_dir``, the warehouse directory, which defaults to a new directory in shared scratch
space. All other parameters are keyword-only.
"""
