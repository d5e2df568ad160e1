"""carelake: clinical encounter analytics on Apache Spark.

Raw patient, encounter, procedure, organization and payer feeds are ingested
(bronze), cleaned under named row rules (silver), aggregated into marts (gold)
and turned into 30-day readmission features, risk scores and model runs.
Every step is a plain DataFrame -> DataFrame function, so the same code runs
in batch, in Structured Streaming and inside the layered refresh job.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
