"""incidentlens: Spark-native analytics for incident records.

Incidents (a time, a place and a category) are cleaned and profiled, turned
into location-by-period panels with lag, trend and season features, forecast
per location in parallel, scored for risk, ranked and clustered into hotspots,
classified, explained with Shapley values and exported as map-ready tables.

Every operator is a plain function over DataFrames or Columns, composable with
``DataFrame.transform``; the ``plans`` package wires them into whole jobs that
read a folder of tables.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
