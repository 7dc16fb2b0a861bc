"""Ingestion queries over the archive in ``data_dir``. Output is written to a new run directory."""

from pyspark.sql import DataFrame, SparkSession

from floortally.operators.screening import accepted
from floortally.sinks.tables import write_with_quarantine
from floortally.sources.archive import Archive
from floortally.workspace import new_run_folder
