"""Basic file operations on any Hadoop-compatible filesystem that the session can access."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder at a Hadoop URI (`s3a://`, `hdfs://`, `file:`). Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path_class = self._hadoop.Path
        self._root = self._path_class(path)
        self._filesystem = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _resolve(self, name: str):
        return self._path_class(self._root, name)

    def exists(self, name: str = ".") -> bool:
        return self._filesystem.exists(self._resolve(name))

    def is_file(self, name: str = ".") -> bool:
        return self._filesystem.isFile(self._resolve(name))

    def children(self, name: str = ".") -> list[str]:
        """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._filesystem.listStatus(self._resolve(name))
        )

    def has_match(self, pattern: str) -> bool:
        """Return whether any path matches the glob pattern."""
        return bool(self._filesystem.globStatus(self._resolve(pattern)))

    def read_text(self, name: str) -> str:
        stream = self._filesystem.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def count(self, name: str) -> int:
        """Count a folder's direct children."""
        return (
            len(self._filesystem.listStatus(self._resolve(name)))
            if self.exists(name)
            else 0
        )

    def describe(self, name: str) -> tuple[str, int]:
        """Return a file's full URI and its size in bytes."""
        status = self._filesystem.getFileStatus(self._resolve(name))
        return status.getPath().toUri().toString(), status.getLen()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file. Raises FileExistsError if it already exists."""
        self._rename(self._draft(name, text), self._resolve(name))

    def update_text(self, name: str, text: str) -> None:
        """Atomically create or overwrite a text file."""
        rename_options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        rename_options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._filesystem.getUri(), self._filesystem.getConf()
        )
        context.rename(self._draft(name, text), self._resolve(name), rename_options)

    def move(self, name: str, new_name: str) -> None:
        """Move a fully written file to `new_name`. Raises FileExistsError if the destination exists."""
        self._filesystem.mkdirs(self._resolve(new_name).getParent())
        self._rename(self._resolve(name), self._resolve(new_name))

    def remove(self) -> None:
        """Recursively delete the folder. Use only on scratch folders created by this run."""
        self._filesystem.delete(self._root, True)

    def _draft(self, name: str, text: str):
        temp_path = self._path_class(
            self._resolve(name).getParent(), f"_draft-{uuid4().hex}"
        )
        stream = self._filesystem.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return temp_path

    def _rename(self, source, target) -> None:
        if self._filesystem.exists(target) or not self._filesystem.rename(
            source, target
        ):
            raise FileExistsError(target.toString())
