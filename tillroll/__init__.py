"""Tillroll: a PySpark data lake for retail purchase lines.

Loads dated CSV files into a raw bronze layer, a typed silver layer and a gold star schema, and
builds data quality checks, merged dimensions, reports and models on top of them.
"""

__version__ = "0.1.0"
