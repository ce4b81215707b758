"""Forecasting models. Spark partitions and distributes the fits; NumPy does the numerical work within each task."""
