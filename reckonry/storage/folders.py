"""File operations that the DataFrame API lacks, for any file system Spark supports."""

from uuid import uuid4

from pyspark.sql import SparkSession

from reckonry.errors import ReckonryError

# File systems on which writes are atomic but renames are not.
_OBJECT_STORES = ("s3", "s3a", "gs")
# Folders created by this run. The library never deletes or moves anything else.
_made_here: set[str] = set()


class Folder:
    """A folder on the session's Hadoop file systems: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")
        self._files = self._at(".").getFileSystem(spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted full paths that match a glob pattern under this folder."""
        statuses = self._files.globStatus(self._at(pattern))
        if not statuses:
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Join the paths in the JVM, since fetching a Java array costs a round trip per element.
        joined_paths = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(joined_paths.split("\0"))

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in a subfolder, excluding hidden and marker files."""
        names = (path.rsplit("/", 1)[1] for path in self.matches(f"{subfolder}/*"))
        return [name for name in names if not name.startswith((".", "_"))]

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def read_text(self, name: str) -> str:
        stream = self._without_checksums().open(self._at(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def replace_text(self, name: str, text: str) -> None:
        """Atomically overwrite a small text file, so readers never see a partial write."""
        fs = self._without_checksums()
        target = self._at(name)
        is_object_store = fs.getUri().getScheme() in _OBJECT_STORES
        write_path = target if is_object_store else self._at(f"_draft-{uuid4().hex}")
        stream = fs.create(write_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not is_object_store and not fs.rename(write_path, target):
            self._rename_over(write_path, target)

    def _without_checksums(self):
        """Return the file system, bypassing local checksum files, which break atomic updates."""
        is_local = self._files.getUri().getScheme() == "file"
        return self._files.getRawFileSystem() if is_local else self._files

    def _rename_over(self, source, target) -> None:
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        rename_options = self._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        context_class = self._java("org.apache.hadoop.fs.FileContext")
        file_context = context_class.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        file_context.rename(source, target, rename_options)

    def new_name(self, prefix: str) -> str:
        """Generate a unique subfolder name and register it as owned by this run."""
        name = f"{prefix}{uuid4().hex}"
        _made_here.add(f"{self.path}/{name}")
        return name

    def _is_own(self, name: str) -> bool:
        return f"{self.path}/{name.split('/')[0]}" in _made_here

    def publish_own(self, name: str, target_name: str) -> None:
        """Rename a completed subfolder of this run to its final name, which must not exist."""
        can_move = self._is_own(name) and not self.has(target_name)
        if not (can_move and self._files.rename(self._at(name), self._at(target_name))):
            raise ReckonryError(
                f"{self.path}/{name} could not be published as {target_name}"
            )

    def remove_own(self, name: str) -> bool:
        """Delete a subfolder owned by this run, or a folder inside one. Otherwise return False."""
        return self._is_own(name) and self._files.delete(self._at(name), True)

    def file_size(self, name: str) -> int | None:
        """Return a file's size in bytes, or None if the entry is a folder."""
        status = self._files.getFileStatus(self._at(name))
        return status.getLen() if status.isFile() else None


class TemporaryFolder(Folder):
    """A uniquely named subfolder that is deleted on application exit, if not removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/reckonry-{uuid4().hex}")
        self._made = self._hadoop_path(self.path)
        self._files.mkdirs(self._made)
        self._files.deleteOnExit(self._made)

    def remove(self) -> None:
        self._files.delete(self._made, True)
        self._files.cancelDeleteOnExit(self._made)
