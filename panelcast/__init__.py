"""panelcast: incident reports to weekly panels, forecasts, scores and explanations on Spark.

The package is a set of DataFrame-to-DataFrame operators (``operators``,
``functions``), readers for the report export and CSV update drops
(``sources``), MLlib-based regression (``models``), grouped forecasting
(``forecasting``), Structured Streaming jobs (``streaming``) and the named
jobs that compose them over a folder of Parquet tables (``plans``).
"""

__version__ = "0.1.0"
