"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def listing(self) -> DataFrame:
        """Recursively list the `path`, `length` and `modificationTime` of files at this location."""
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        return files_df.select("path", "length", "modificationTime")

    def size(self) -> int:
        """Return the total size of this file or directory in bytes."""
        return self._system.getContentSummary(self._path).getLength()

    def signature(self) -> list:
        """Return a value that changes when a file at this location is added, removed or rewritten."""
        status = self._system.getFileStatus(self._path)
        if status.isFile():
            return [
                status.getPath().toString(),
                status.getLen(),
                status.getModificationTime(),
            ]
        return list(self.listing().selectExpr("bit_xor(xxhash64(*))").first())

    def read_json(self):
        stream = self._system.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, value) -> None:
        """Atomically write `value` as JSON, raising `FileExistsError` instead of overwriting."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_file._path, self._path):
            raise FileExistsError(f"another writer created {self.path}")


def fingerprint(*parts) -> str:
    """Return a short hash of input signatures and parameters, which may be dataclasses."""
    return hashlib.sha256(json.dumps(parts, default=vars).encode()).hexdigest()[:20]
