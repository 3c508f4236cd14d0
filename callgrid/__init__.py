"""callgrid: call-detail-record analytics on Apache Spark.

The package reads subscribers, cell towers and calls (a star schema) or flat
call feeds, checks and cleans them, and publishes usage marts, traffic
reports, trends, distributions and small MLlib models of call volume.

Every operator is a function from DataFrames to a DataFrame.  Operators never
create sessions, print, or collect data-sized results; the few that need a
driver-side value (bucket boundaries, bucket sizes, model coefficients) pull a
result whose size is bounded by a parameter, not by the data.
"""

__version__ = "0.1.0"
