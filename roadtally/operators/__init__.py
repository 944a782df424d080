"""DataFrame-to-DataFrame transformations, independent of storage paths.

Many accept ``by``, a set of additional grouping columns, and process each group independently. The monthly job
passes ``("year_month",)`` to process any number of months in the same Spark jobs.
"""
