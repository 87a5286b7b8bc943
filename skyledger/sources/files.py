"""Directory operations and JSON metadata files on any file system that Spark writes to."""

import copy
import json

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system.

    A note is a small JSON metadata object. Writes alternate between two files, so an interrupted write
    leaves the previous version readable, even on file systems without atomic renames.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        hadoop_fs = spark._jvm.org.apache.hadoop.fs
        hadoop_conf = spark._jsc.hadoopConfiguration()
        self._hadoop_path = hadoop_fs.Path
        self._file_system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)
        if (uri := self._file_system.getUri()).getScheme() == "file":
            # LocalFileSystem keeps checksums in a sidecar file, which an interrupted write could leave out of sync.
            self._file_system = hadoop_fs.RawLocalFileSystem()
            self._file_system.initialize(uri, hadoop_conf)

    def subfolder(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def exists(self, name: str = "") -> bool:
        return self._file_system.exists(self._child(name))

    def create(self, name: str = "") -> None:
        """Create the directory, or a subdirectory, if it does not exist."""
        if not self._file_system.mkdirs(self._child(name)):
            raise OSError(f"Cannot create {self.path}/{name}.")

    def address(self, name: str = "") -> str:
        """Return the fully qualified URI of the directory or a child path, valid from any working directory."""
        return self._file_system.makeQualified(self._child(name)).toString()

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        statuses = self._file_system.globStatus(self._child(pattern)) or ()
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def usage(self, name: str = "") -> tuple[int, int]:
        """Return the file count and total size in bytes under the directory or a child path."""
        summary = self._file_system.getContentSummary(self._child(name))
        return summary.getFileCount(), summary.getLength()

    def move(self, name: str, new_name: str) -> None:
        """Move a file or subdirectory to a new relative path, which must not already exist."""
        target = self._child(new_name)
        self._file_system.mkdirs(target.getParent())
        if self._file_system.exists(target) or not self._file_system.rename(
            self._child(name), target
        ):
            raise OSError(f"Cannot move {name} to {new_name} in {self.path}.")

    def read_note(self, name: str) -> dict:
        """Return the latest fully written metadata for ``name``, or an empty dict if there is none."""
        return self._newest(name)["content"]

    def write_note(self, name: str, content: dict) -> None:
        version = self._newest(name)["turn"] + 1
        stream = self._file_system.create(
            self._child(f"{name}.{version % 2}.json"), True
        )
        try:
            stream.write(
                json.dumps({"turn": version, "content": content}, indent=1).encode()
            )
        finally:
            stream.close()

    def _newest(self, name: str) -> dict:
        snapshots = filter(
            None, (self._read_json(f"{name}.{slot}.json") for slot in (0, 1))
        )
        return max(
            snapshots,
            key=lambda snapshot: snapshot["turn"],
            default={"turn": 0, "content": {}},
        )

    def _read_json(self, name: str) -> dict | None:
        path = self._child(name)
        if not self._file_system.exists(path):
            return None
        stream = self._file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except (json.JSONDecodeError, UnicodeDecodeError):
            return None
        finally:
            stream.close()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
