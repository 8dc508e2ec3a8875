"""weekcast: weekly demand forecasting on Spark.

Raw order lines go in; clean daily lines, gap-free weekly series, lag,
seasonal, trend and holiday features, fitted regression models and weekly
forecasts per product (and per warehouse) come out. Every step is a
DataFrame-to-DataFrame function so that Catalyst plans the whole job.
"""

__version__ = "0.1.0"
