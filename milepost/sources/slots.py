"""Replace a stored result without a moment at which there is none.

A result lives in one of two folders. A new one is written to the folder that isn't in use and then published
by one small row. If the writing stops halfway, readers still get the last complete result.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_PUBLISHED = "version long, slot string"


class Slots:
    """The two folders under `folder`, and the list of what was published in them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.version, self._slot = -1, ""
        try:
            last = spark.read.schema(_PUBLISHED).parquet(f"{folder}/published").orderBy(F.desc("version")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            last = None
        if last:
            self.version, self._slot = last

    @property
    def current(self) -> str | None:
        """The folder of the last published result, if there is one."""
        return f"{self.folder}/{self._slot}" if self._slot else None

    @property
    def free(self) -> str:
        """The folder to write the next result to."""
        return f"{self.folder}/{'b' if self._slot == 'a' else 'a'}"

    def publish(self, version: int) -> None:
        """Make the free folder the current one. Versions must rise."""
        slot = self.free[-1]
        self.spark.createDataFrame([(version, slot)], _PUBLISHED).coalesce(1).write.mode("append").parquet(f"{self.folder}/published")
        self.version, self._slot = version, slot
