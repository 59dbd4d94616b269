"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

_SAMPLE_BYTES = 1 << 15


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopFileSystem:
    """Wrapper for the Hadoop file system at ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at this exact path."""
        return self._system.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, with the scheme and host that Spark would use."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def matches(self, pattern: str) -> bool:
        """Return whether a path or glob pattern matches any file or directory."""
        return bool(self._system.globStatus(self._path(pattern)))

    def children(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        entries = (
            self._system.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def first_line(self, file: str) -> str | None:
        """Return the first non-blank line of a UTF-8 file, decompressing it if needed."""
        io = self._jvm.java.io
        with closing(
            io.BufferedReader(io.InputStreamReader(self._open(file), "UTF-8"))
        ) as reader:
            return next(
                (line for line in iter(reader.readLine, None) if line.strip()), None
            )

    def line_separator(self, file: str) -> str:
        """Return CR if most lines at the start of the file end in a bare CR, otherwise LF."""
        with closing(self._open(file)) as stream:
            sample = stream.readNBytes(_SAMPLE_BYTES)
        return (
            "\r"
            if sample.count(b"\r") > sample.count(b"\n") + sample.count(b"\r\n")
            else "\n"
        )

    def create(self, file: str, line: str) -> None:
        """Atomically create a single-line file, failing if it already exists."""
        directory, _, name = file.rpartition("/")
        temp_path = self._path(f"{directory}/_{name}.{uuid.uuid4().hex}")
        target_path = self._path(file)
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(bytearray(line + "\n", "utf-8"))
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"another writer has already created {file}")

    def _open(self, file: str):
        path = self._path(file)
        codec_factory = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._settings
        )
        codec = codec_factory.getCodec(path)
        stream = self._system.open(path)
        return stream if codec is None else codec.createInputStream(stream)
