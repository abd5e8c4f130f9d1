"""plantledger: a Spark-native revenue, cost and margin ledger for power plants.

The package turns raw market settlements, nuclear-waste workbooks and year-to-date
accounting balances into one monthly ledger, pivots it into a wide model table, and
learns plant cost from production with Spark MLlib and DataFrame aggregates.

Layout
------
functions/   column expressions (day-first dates, decimal text, concept names)
sources/     readers and writers (delimited text, workbooks, ledger files)
operators/   reusable relational, statistical and time-series DataFrame operators
plans/       the ledger jobs, each a DataFrame -> DataFrame function
modeling/    splits, features, regressors and their evaluation
streaming/   the incremental settlement ledger on Structured Streaming
jobs/        runnable entry points taking (spark, input_folder)
"""

__version__ = "0.1.0"
