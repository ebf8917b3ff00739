"""Small text files on the cluster's file system, read and written by the driver.

Spark writes folders of data; a commit is one small file that must appear whole or
not at all.  This uses the Hadoop file API that Spark itself uses, so any path that
Spark can write to works.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class SmallFiles:
    def __init__(self, spark: SparkSession):
        self.java = spark.sparkContext._jvm
        self.settings = spark.sparkContext._jsc.hadoopConfiguration()

    def _at(self, path: str):
        place = self.java.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.settings), place

    def read(self, path: str) -> str | None:
        """The file's text, or None if there is no such file."""
        system, place = self._at(path)
        if not system.exists(place):
            return None
        source = system.open(place)
        try:
            return self.java.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        finally:
            source.close()

    def names(self, folder: str) -> list[str]:
        system, place = self._at(folder)
        return [entry.getPath().getName() for entry in system.listStatus(place)] if system.exists(place) else []

    def create(self, path: str, text: str) -> bool:
        """Write a new file in one step; False if it exists already."""
        return self._write(path, text, "NONE")

    def replace(self, path: str, text: str) -> None:
        """Write a file in one step, over an earlier one."""
        self._write(path, text, "OVERWRITE")

    def remove(self, path: str) -> None:
        system, place = self._at(path)
        system.delete(place, True)

    def _write(self, path: str, text: str, mode: str) -> bool:
        system, place = self._at(path)
        part = self.java.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}")
        target = system.create(part, False)
        target.write(bytearray(text.encode()))
        target.close()
        rename = getattr(self.java.org.apache.hadoop.fs, "Options$Rename")
        modes = self.java.java.lang.reflect.Array.newInstance(rename.NONE.getClass(), 1)
        modes[0] = getattr(rename, mode)
        try:
            self.java.org.apache.hadoop.fs.FileContext.getFileContext(system.getUri(), self.settings).rename(
                system.makeQualified(part), system.makeQualified(place), modes)
            return True
        except Py4JJavaError as failure:
            system.delete(part, False)
            if failure.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
                raise
            return False
