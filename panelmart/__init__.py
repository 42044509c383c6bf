"""panelmart: a Spark-native star schema for monthly trade series.

Ingest landed JSON payloads and CSV panels, stage and key the observations, build date,
series and event dimensions around a monthly fact with trailing-window metrics, check
its quality, profile the inputs and run what-if scenarios -- all as DataFrame plans.
"""

__version__ = "0.1.0"
