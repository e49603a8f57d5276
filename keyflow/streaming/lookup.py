"""A small lookup table that follows its changelog while a job runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keyflow.session import fresh_location


class LiveLookup:
    """The table that ``build`` makes of a changelog, made anew only when the changelog has new files.

    ``read`` gives the changelog as a DataFrame. Every version is saved in a folder of its own,
    so micro-batches in between read the small table and only list the changelog's files.
    Archives grow by new files; a file whose content changes under its old name isn't noticed.
    """

    def __init__(self, spark: SparkSession, read: Callable[[SparkSession], DataFrame], build: Callable[[DataFrame], DataFrame], name: str):
        self.read, self.build, self.path = read, build, fresh_location(spark, name)
        self.version, self.files = 0, None

    def current(self, spark: SparkSession) -> DataFrame:
        """The newest version of the table."""
        changelog = self.read(spark)
        files = sorted(changelog.inputFiles())
        if files != self.files:
            self.build(changelog).write.parquet(f"{self.path}/version={self.version + 1}")
            self.version, self.files = self.version + 1, files
        return spark.read.parquet(f"{self.path}/version={self.version}")
