"""Files of shared storage: small listings and markers on Spark's driver, through
the Hadoop filesystem that Spark itself uses for the path."""

from __future__ import annotations

from pyspark.sql import SparkSession


class SharedFolder:
    """One folder of any filesystem that the session can open."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._root = self._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._root.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())

    def _at(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._root, name)

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def names(self) -> list[str]:
        """Names directly in the folder; none if it is absent."""
        if not self._fs.exists(self._root):
            return []
        return [status.getPath().getName() for status in self._fs.listStatus(self._root)]

    def mark(self, name: str) -> None:
        """Leave an empty file."""
        self._fs.create(self._at(name), True).close()

    def delete_own(self, name: str) -> None:
        """Delete a folder that the calling job has just made itself."""
        self._fs.delete(self._at(name), True)
