"""crashlens: crash-record analytics on Spark.

Loads the crash extracts (units, persons, charges, damages, endorsements,
restrictions), answers the crash analyses and their companion reports as lazy
DataFrame plans, stores results as Parquet, and keeps streaming versions current.
"""

__version__ = "0.1.0"
