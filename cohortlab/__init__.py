"""cohortlab: A/B experiment analytics for order data on Apache Spark.

The library reads raw order, assignment, consumer and merchant feeds, draws a
repeatable balanced sample of customers from each experiment arm, tags orders
with their arm and compares the arms on revenue, ticket, repeat buying, time
between orders and weekend share, with breakdowns by platform, district,
merchant, language, weekday, hour band and day.

Every operator is a plain function from DataFrames to a DataFrame.  Operators
never collect, cache or change session settings; the jobs in
``cohortlab.plans.jobs`` bind them to a folder of tables.
"""

__version__ = "0.1.0"
