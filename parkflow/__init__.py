"""parkflow: availability, utilization and prediction jobs for a vehicle-sharing parking feed, on Spark."""

__version__ = "0.1.0"
