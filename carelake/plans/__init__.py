"""Wiring of the layers (bronze, silver, gold, ML) and the runnable jobs."""
