"""Task-side listing, reading and writing of individual files in a folder.

Spark's file sources recurse into subfolders and skip empty files, and its sinks choose the file
names and rename each sample's folder on the driver. Lab folders need the opposite behavior, so
tasks access them through PyArrow. Only bytes pass through Python: records are parsed and serialized
by Spark expressions, and the driver makes no per-file calls.
"""

import io
import itertools
import operator
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager, suppress
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratioquant.schema import InputError
from ratioquant.session import (
    resolve_hadoop_path,
    materialize,
    ship_library,
    task_count,
)

# Maps Hadoop URI schemes to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}

_LISTING_SCHEMA = "file_path string, modified_at timestamp, size_bytes bigint"
_WRITE_RESULT_SCHEMA = "file_path string, size_bytes bigint"
_NAMES_PER_BATCH = 10_000
_COPY_BUFFER_BYTES = 1 << 23


@dataclass(frozen=True)
class Folder:
    """A folder on a shared disk, on HDFS or in an object store."""

    storage: fs.FileSystem
    path: str

    @classmethod
    def if_reachable(cls, spark: SparkSession, location: str) -> "Folder | None":
        """Resolve ``location`` as Spark would. Return None if only Hadoop connectors can access the storage."""
        filesystem, path = resolve_hadoop_path(spark, location)
        uri = filesystem.makeQualified(path).toUri()
        scheme = _SCHEME_ALIASES.get(uri.getScheme(), uri.getScheme())
        try:
            folder = cls(
                *fs.FileSystem.from_uri(
                    f"{scheme}://{uri.getAuthority() or ''}{quote(uri.getPath())}"
                )
            )
            folder.storage.get_file_info(folder.path)
        except (OSError, pa.ArrowException):
            return None
        ship_library(spark)
        return folder

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "Folder":
        if folder := cls.if_reachable(spark, location):
            return folder
        raise InputError(f"{location}: this job needs storage that PyArrow can open")

    def listing(self, spark: SparkSession) -> DataFrame:
        """Return a non-recursive snapshot of the folder's files, including empty ones."""
        if self.storage.get_file_info(self.path).type != fs.FileType.Directory:
            raise InputError(f"the folder {self.path} does not exist")

        def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            files = (
                entry
                for entry in self.storage.get_file_info(fs.FileSelector(self.path))
                if entry.is_file
            )
            return _to_record_batches(
                {"file_path": f.base_name, "modified_at": f.mtime, "size_bytes": f.size}
                for f in files
            )

        return materialize(
            spark.range(0, 1, 1, 1).mapInArrow(list_files, _LISTING_SCHEMA)
        )

    def lines_between(self, name: str, size: str, start: str, end: str) -> Column:
        """Return, as bytes, the complete lines of a file that begin in the byte range [``start``, ``end``).

        Fails if the file no longer has its listed ``size``, since records would be lost or misnumbered.
        """

        @F.arrow_udf("binary")
        def read_splits(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for columns in batches:
                for split in zip(*(column.to_pylist() for column in columns)):
                    yield pa.array([self._lines(*split)], pa.binary())

        return read_splits(name, size, start, end)

    def write(
        self,
        lines_df: DataFrame,
        preamble: str = "",
        file_name_fn: Callable[[str], str] = str,
    ) -> DataFrame:
        """Write the ``text`` of each group of consecutive rows with the same ``key`` to a file, and list the files.

        Each group must map to a unique file name. Writes are atomic and overwrite any existing file
        of that name, so task retries are idempotent. Files are staged in a ``workspace``, so an
        executor that fails mid-write leaves no partial files in the output.
        """

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                chunk
                for batch in batches
                for chunk in _concat_consecutive_by_key(batch["key"], batch["text"])
            )
            return _to_record_batches(
                self._put(
                    file_name_fn(key),
                    staging_dir,
                    preamble.encode(),
                    (text for _, text in group),
                )
                for key, group in itertools.groupby(chunks, operator.itemgetter(0))
            )

        with self.workspace() as staging_dir:
            return materialize(
                lines_df.mapInArrow(write_partition, _WRITE_RESULT_SCHEMA)
            )

    def write_with_excerpts(
        self,
        lines_df: DataFrame,
        subset_folder: "Folder",
        preamble: str = "",
        file_name_fn: Callable[[str], str] = str,
    ) -> DataFrame:
        """Like ``write``, but also write each file's ``chosen`` rows, if any, under the same name in ``subset_folder``.

        Both files start with the preamble and the first row's ``header``. All other rows must have an empty ``header``.
        """

        def to_chunks(batch: pa.RecordBatch) -> Iterator[tuple]:
            subset_text = pc.if_else(
                batch["chosen"].fill_null(False), batch["text"], ""
            )
            return _concat_consecutive_by_key(
                batch["key"], batch["header"], batch["text"], subset_text
            )

        def write_group(name: str, group: Iterator[tuple]) -> dict:
            first = next(group)
            header = preamble.encode() + first[1].to_pybytes()
            buffer_pairs = (chunk[2:] for chunk in itertools.chain([first], group))
            return self._put(
                name,
                staging_dir,
                header,
                subset_folder._put_aside(
                    name, subset_staging_dir, header, buffer_pairs
                ),
            )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            groups = itertools.groupby(
                itertools.chain.from_iterable(map(to_chunks, batches)),
                operator.itemgetter(0),
            )
            return _to_record_batches(
                write_group(file_name_fn(key), group) for key, group in groups
            )

        with self.workspace() as staging_dir, subset_folder.workspace() as subset_staging_dir:
            return materialize(
                lines_df.mapInArrow(write_partition, _WRITE_RESULT_SCHEMA)
            )

    def assemble(self, files_df: DataFrame) -> DataFrame:
        """Concatenate the ``parts`` of each ``file_path`` under a single ``header``, skipping each part's own copy."""

        def read_parts(parts: list[str], header_size: int) -> Iterator[pa.Buffer]:
            for part in parts:
                with self.storage.open_input_file(f"{self.path}/{part}") as stream:
                    stream.seek(header_size)
                    while data := stream.read_buffer(_COPY_BUFFER_BYTES):
                        yield data

        def concat_parts(file_path: str, header: str, parts: list[str] | None) -> dict:
            return self._put(
                file_path,
                staging_dir,
                header.encode(),
                read_parts(parts or [], len(header.encode())),
            )

        def assemble_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _to_record_batches(
                concat_parts(**row) for batch in batches for row in batch.to_pylist()
            )

        repartitioned_df = files_df.select("file_path", "header", "parts").repartition(
            task_count(files_df.sparkSession), "file_path"
        )
        with self.workspace() as staging_dir:
            return materialize(
                repartitioned_df.mapInArrow(assemble_partition, _WRITE_RESULT_SCHEMA)
            )

    @contextmanager
    def workspace(self) -> Iterator[str]:
        """Create a hidden staging subfolder, yield its name, and delete it on exit."""
        name = f"_parts-{uuid.uuid4().hex}"
        self.storage.create_dir(f"{self.path}/{name}")
        try:
            yield name
        finally:
            # Aborted tasks may still be writing here; a cleanup failure must not mask the job's outcome.
            with suppress(OSError):
                self.storage.delete_dir(f"{self.path}/{name}")

    def _lines(self, name: str, size: int, start: int, end: int) -> bytes:
        with io.BufferedReader(
            self.storage.open_input_file(f"{self.path}/{name}")
        ) as stream:
            if stream.raw.size() != size:
                raise InputError(f"{name} has changed since its folder was listed")
            if start:
                stream.seek(start - 1)
                stream.readline()
            data = stream.read(max(end - stream.tell(), 0))
            return data if data[-1:] in (b"", b"\n") else data + stream.readline()

    def _put(
        self, name: str, staging_dir: str, header: bytes, buffers: Iterable[pa.Buffer]
    ) -> dict:
        with self._drafted(name, staging_dir) as stream:
            size = sum(map(stream.write, itertools.chain([header], buffers)))
        return {"file_path": name, "size_bytes": size}

    def _put_aside(
        self,
        name: str,
        staging_dir: str,
        header: bytes,
        buffer_pairs: Iterable[tuple[pa.Buffer, pa.Buffer]],
    ) -> Iterator[pa.Buffer]:
        """Yield the first buffer of each pair and write the second to a file, which is skipped if all are empty."""
        with ExitStack() as stack:
            stream = None
            for full_buffer, subset_buffer in buffer_pairs:
                if subset_buffer.size:
                    if stream is None:
                        stream = stack.enter_context(self._drafted(name, staging_dir))
                        stream.write(header)
                    stream.write(subset_buffer)
                yield full_buffer

    @contextmanager
    def _drafted(self, name: str, staging_dir: str) -> Iterator[pa.NativeFile]:
        """Open a temporary file for writing, and rename it to ``name`` if the block exits without an error."""
        final_path = f"{self.path}/{name}"
        temp_path = f"{self.path}/{staging_dir}/{uuid.uuid4().hex}"
        self.storage.create_dir(posixpath.dirname(final_path))
        try:
            with self.storage.open_output_stream(temp_path) as stream:
                yield stream
            self.storage.move(temp_path, final_path)
        except BaseException:
            with suppress(OSError):
                self.storage.delete_file(temp_path)
            raise


def _concat_consecutive_by_key(keys: pa.Array, *columns: pa.Array) -> Iterator[tuple]:
    """For each run of equal keys, return the key and one buffer of concatenated text per column."""
    runs = pc.run_end_encode(keys)
    offsets = [0, *runs.run_ends.to_pylist()]
    concatenated = [
        pc.binary_join(
            pa.ListArray.from_arrays(offsets, texts), pa.scalar("", texts.type)
        )
        for texts in columns
    ]
    return zip(
        runs.values.to_pylist(),
        *((text.as_buffer() for text in texts) for texts in concatenated),
    )


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(batch))
        for batch in itertools.batched(rows, _NAMES_PER_BATCH)
    )
