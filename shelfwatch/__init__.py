"""shelfwatch: retail shelf analytics on Apache Spark.

Daily store x item sales go in; out come demand baselines, the value of lost
sales, on-shelf-availability and inventory clean-up alerts, low-expected-sales
alerts against store peer groups, weekly year-over-year reports and field-visit
interventions.  Every operator is a function from DataFrames to a DataFrame;
the incremental jobs in ``shelfwatch.plans`` compose them over partitioned
Parquet tables.
"""

__version__ = "0.1.0"
