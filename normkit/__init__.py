"""normkit: turn messy, multi-valued records into clean, keyed tables and report on them, on Spark.

Three families of jobs share one toolbox of DataFrame operators:

* sales sheets (wide tab-separated lines with parallel ``;`` lists) become a snowflake of six
  tables with dense, ordered keys, checked constraints and a set of sales reports;
* a wide Students table and a gradebook export are reshaped, imputed, scaled and graded;
* variant call files are parsed, their INFO annotations typed by inference over the whole data
  set, stored as JSON Lines, looked up and scored by deleteriousness predictors.

Every job is a function from DataFrames to DataFrames built from native Spark expressions.
"""

__version__ = "0.1.0"
