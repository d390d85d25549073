"""Small file-system helpers over the session's Hadoop file system, so that the
same code works on local disk, HDFS or an object store."""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsc.hadoopConfiguration()
        self.fs = self.path(path).getFileSystem(self._conf)

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def mkdirs(self, p: str) -> None:
        self.fs.mkdirs(self.path(p))

    def list_names(self, folder: str) -> list[str]:
        if not self.exists(folder):
            return []
        return sorted(str(s.getPath().getName()) for s in self.fs.listStatus(self.path(folder)))

    def size(self, p: str) -> int:
        return int(self.fs.getFileStatus(self.path(p)).getLen())

    def write_bytes(self, p: str, data: bytes) -> None:
        out = self.fs.create(self.path(p), True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()

    def rename(self, src: str, dst: str) -> bool:
        return bool(self.fs.rename(self.path(src), self.path(dst)))

    def move(self, src: str, dst: str) -> None:
        """Give a file a new path, in a folder that may not exist yet."""
        self.mkdirs(dst.rsplit("/", 1)[0])
        if not self.rename(src, dst):
            raise OSError(f"cannot move {src} to {dst}")

    def delete(self, p: str, recursive: bool = True) -> None:
        self.fs.delete(self.path(p), recursive)

    def replace(self, src: str, dst: str) -> None:
        """Give a file the path `dst` in one step, whatever lies there: a reader of
        `dst` finds the old file or the new one."""
        source, target = (self.fs.makeQualified(self.path(p)) for p in (src, dst))
        overwrite = getattr(self._jvm.org.apache.hadoop.fs, "Options$Rename")
        options = self._gateway.new_array(overwrite, 1)
        options[0] = overwrite.OVERWRITE
        self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), self._conf).rename(source, target, options)

    def read_text(self, p: str) -> str:
        """A small UTF-8 file."""
        stream = self.fs.open(self.path(p))
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
