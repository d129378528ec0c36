"""panelspark: panel time-series analytics on Spark.

A panel tracks many entities over logical time, with a target at several
forecast horizons.  The package profiles such panels, cleans and encodes
them without leaking the future, derives lag, rolling and cross-sectional
features, screens them, splits by time, fits per-segment models with MLlib
and blends and scores predictions.  Every operator builds a lazy Spark plan;
only results whose size depends on the number of features, segments or
folds ever reach the Spark driver.
"""

__version__ = "0.1.0"
