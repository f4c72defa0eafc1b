"""Retail promotion analytics on Spark.

The package lands and registers purchase, product, household, coupon and
campaign tables, cleans their keys, attributes each coupon purchase to the
campaign that offered it, flags the baskets that used a coupon or a campaign,
publishes a day-partitioned fact, and reports coupon and campaign performance
on top of it.  Everything is expressed with DataFrame and Spark SQL operators
so that Catalyst plans and distributes the work.

Layout:

* ``sources``    reading and writing tables: Parquet and CSV scans, staging,
                 publishing, catalog registration.
* ``functions``  column expressions and small reusable plan fragments.
* ``operators``  DataFrame-to-DataFrame building blocks: cleaning,
                 attribution, basket flags, the enriched fact, data checks.
* ``plans``      reports and analyses over the fact.
* ``streaming``  Structured Streaming versions of the fact and its KPIs.
* ``jobs``       entry points of the form ``job(spark, root)`` that read the
                 raw tables under ``root`` and return a result DataFrame.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
