"""telegrid: spacecraft telemetry on a regular time grid, as Spark jobs.

Loads irregular sensor, command, pointing, event, context and power logs,
puts them on a 15-minute grid, fills the gaps, selects a regression model
per sliding window, merges the winners into segments, scores new data and
answers the dashboard's reporting queries.
"""

__version__ = "0.1.0"
