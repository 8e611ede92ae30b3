"""Currency-strength analytics on one-minute FX bars, built on Spark DataFrames.

The library loads raw bar lines, validates and deduplicates them, aligns the
USD basket minute by minute, repairs skipped five-minute marks, measures each
currency's distance from its moving average in pips, derives debounced buy and
sell USD signals, labels every signal by the price barrier it touches first and
assembles feature and label tables for modelling.  Every step is a function
from DataFrames to DataFrames so the whole job is one lazy Spark plan.
"""

__version__ = "0.1.0"
