"""Job progress tracking: a ledger of completed work units and a final metrics report."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession

from recordloom.sinks.filesystem import list_names, read_json, write_json

log = logging.getLogger(__name__)

_SUFFIX = ".json"


class Ledger:
    """Stores one JSON file per work unit, written only after the unit's output is complete."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def finished(self) -> list[str]:
        """Return the sorted names of the completed work units."""
        file_names = list_names(self._spark, self._folder)
        return [
            name.removesuffix(_SUFFIX) for name in file_names if name.endswith(_SUFFIX)
        ]

    def facts(self, unit_name: str) -> dict:
        """Return the metadata recorded for a completed work unit."""
        return read_json(self._spark, f"{self._folder}/{unit_name}{_SUFFIX}")

    def record(self, unit_name: str, metadata: Mapping) -> None:
        """Mark a work unit as complete and save its metadata."""
        write_json(self._spark, f"{self._folder}/{unit_name}{_SUFFIX}", metadata)


def write_report(spark: SparkSession, output_dir: str, metrics: Mapping) -> None:
    """Log a job's final metrics and write them to ``<output_dir>/report.json``."""
    log.info("%s: %s", output_dir, metrics)
    write_json(spark, f"{output_dir}/report.json", metrics)
