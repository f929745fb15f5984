"""tidemark: trends and outliers in price series with PySpark.

Sliding-window EWMA, z-scores and Bollinger bands per symbol, bar building
and cleaning, result-folder reading and signals, in batch and in Structured
Streaming. See ``tidemark.plans`` for the runnable jobs.
"""

__version__ = "0.1.0"
