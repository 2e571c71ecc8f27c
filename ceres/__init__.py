"""ceres: Spark-native ingest and analytics for crop-harvest and weather-station data.

The package turns landed HTTP payloads (harvest workbooks, station catalogs, station
reading histories and agricultural statistics) into typed raw tables, builds a star
schema of annual production and climate by Brazilian state, and answers analytical
questions over both.  Every job is a DataFrame plan; Python runs on executors only
where a plan needs an injected transport or a small per-group model.
"""

__all__ = ["session", "schemas", "lookups"]
