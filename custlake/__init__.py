"""custlake: customer analytics for subscription telecoms on Apache Spark.

The package curates raw account, billing, usage and service tables, builds a
one-row-per-account customer profile, scores and explains churn risk,
recommends add-on products and retention offers, computes bill runs and
business measures, follows entity relationships, routes customer messages,
searches a knowledge base and processes the customer event feed in batch or
as a stream.  Every operator is a function from DataFrames to a DataFrame so
that Catalyst plans the whole job and executors do the work.
"""

from custlake.sources.tables import Lake, read_table

__all__ = ["Lake", "read_table"]
