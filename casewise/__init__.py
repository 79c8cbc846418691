"""casewise: counting and forecasting clinic case loads with Spark.

The package turns diagnosis notes into monthly case counts per clinic,
maintains those counts in batch or as a stream, builds seasonal, lag and
rolling features, fits one ridge model per series, forecasts month by month
and splits each forecast into whole cases per disease.  Every operator takes
and returns Spark DataFrames, so any number of clinics is processed in
parallel; nothing is collected to the driver to be fitted.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
