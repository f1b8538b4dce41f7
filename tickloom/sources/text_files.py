"""Write text files with exact file names, and read them back with line numbers.

A name that exceeds the file system limit is shortened with a hash, preserving its suffix. The full
name is stored in a ``.name`` sidecar file and restored on read.
"""

import hashlib
import re
import uuid
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)

from tickloom.functions.batches import iter_consecutive_groups
from tickloom.operators.series import PIECE, Series
from tickloom.sources.folders import Folder
from tickloom.workspace import broadcast_if_small, checkpoint

# Percent-encoded in file names: characters that are invalid in a path, a leading character that would
# hide the file, and a percent sign that would be mistaken for an escape sequence.
_UNSAFE_IN_NAME = re.compile(r"[/\\:\x00-\x1f]|^[._]|%(?=[0-9A-F]{2})")

_MAX_NAME_BYTES = 255
_FULL_NAME_SUFFIX = ".name"

_COPY_BUFFER_BYTES = 16 * 2**20


def write_named_files(
    lines: DataFrame, folder: str, order_by: Sequence[str], header: str | None = None
) -> None:
    """Write each ``file_name`` with its ``line_text`` sorted by ``order_by``, leaving other files unchanged.

    Spark's writers generate their own file names, so tasks write these files directly. A large file is
    sorted and written in parallel pieces, and a final task only concatenates their bytes.
    """
    series = Series.of(
        lines.select("file_name", "line_text", *order_by),
        ["file_name"],
        order_by,
        stored=True,
    )
    piece_id = col(PIECE) if series.is_cut else lit(None).cast("int")
    target = Folder(lines.sparkSession, folder)
    with target.scratch() as staging:
        writer = _FileWriter.into(target, staging, header)
        written = (
            series.rows.repartition(*series.piece_keys)
            .sortWithinPartitions(*series.piece_keys, *order_by)
            .select(
                "file_name",
                piece_id.alias("piece"),
                concat("line_text", lit("\n")).alias("line"),
            )
            .mapInArrow(writer.write_lines, "file_name string, piece int")
        )
        if series.is_cut:
            pieces_by_file = written.dropna().groupBy("file_name")
            written = pieces_by_file.applyInArrow(
                lambda pieces: writer.join_pieces(pieces), written.schema
            )
        written.write.format("noop").mode("append").save()


def append_named_files(
    lines: DataFrame, folder: str, order_by: Sequence[str], header: str | None = None
) -> None:
    """Append each ``line_text`` to ``<folder>/<name without extension>/<part>/<file_name>`` unless already present.

    Each ``part`` must be small, such as one day: its file is rewritten in full so readers never see a partial write.
    """
    target = Folder(lines.sparkSession, folder)
    with target.scratch() as staging:
        sorted_lines = lines.repartition("file_name", "part").sortWithinPartitions(
            "file_name", "part", *order_by
        )
        written = sorted_lines.select("file_name", "part", "line_text").mapInArrow(
            _FileWriter.into(target, staging, header).extend_parts,
            "file_name string, part string",
        )
        written.write.format("noop").mode("append").save()


def _escape_name(name: str) -> str:
    return _UNSAFE_IN_NAME.sub(lambda match: f"%{ord(match[0]):02X}", name)


def _name_on_disk(name: str) -> str:
    escaped = _escape_name(name).encode()
    if len(escaped) > _MAX_NAME_BYTES:
        escaped = b"~".join(
            [escaped[:80], hashlib.sha256(escaped).hexdigest().encode(), escaped[-80:]]
        )
    return escaped.decode(errors="ignore")


@dataclass
class _FileWriter:
    """Executor-side file writer. Files are renamed into place only when complete, so task retries are safe."""

    folder: str
    scratch_name: str
    header: bytes

    @classmethod
    def into(cls, target: Folder, staging: Folder, header: str | None) -> "_FileWriter":
        """Create a writer that keeps its temporary files in ``staging``, a subfolder of ``target``."""
        staging.create()
        return cls(
            str(target), staging.name, b"" if header is None else f"{header}\n".encode()
        )

    def write_lines(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Stream sorted lines to their output files, or to the staging folder for pieces of a larger file."""
        for key, group_batches in iter_consecutive_groups(
            batches, ["file_name", "piece"]
        ):
            name = key["file_name"][0].as_py()
            piece_id = key["piece"][0].as_py()
            chunks = (
                "".join(batch["line"].to_numpy(zero_copy_only=False)).encode()
                for batch in group_batches
            )
            if piece_id is None:
                self._save_named("", name, chain([self.header], chunks))
            else:
                self._save(f"{self.scratch_name}/{piece_id}", chunks)
            yield key

    def join_pieces(self, pieces: pa.Table) -> pa.Table:
        """Concatenate a file's staged pieces, in order, into the output file."""
        paths = (
            f"{self.scratch_name}/{piece_id}"
            for piece_id in sorted(pieces["piece"].to_pylist())
        )
        self._save_named(
            "",
            pieces["file_name"][0].as_py(),
            chain([self.header], *map(self._read, paths)),
        )
        return pieces

    def extend_parts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Append sorted lines to their files, skipping lines already present so that retries are idempotent."""
        for key, group_batches in iter_consecutive_groups(
            batches, ["file_name", "part"]
        ):
            name = key["file_name"][0].as_py()
            subfolder = (
                f"{_name_on_disk(name).rsplit('.', 1)[0]}/{key['part'][0].as_py()}/"
            )
            path = subfolder + _name_on_disk(name)
            content = self.header
            if self._files.get_file_info(path).is_file:
                content = b"".join(self._read(path))
            else:
                self._files.create_dir(subfolder)
            seen = set(content.splitlines())
            lines = (
                line.encode()
                for batch in group_batches
                for line in batch["line_text"].to_pylist()
            )
            self._save_named(
                subfolder,
                name,
                [
                    content
                    + b"".join(line + b"\n" for line in lines if line not in seen)
                ],
            )
        yield from ()

    @cached_property
    def _files(self) -> fs.FileSystem:
        scheme, _, path = self.folder.partition(":")
        if scheme == "file":
            return fs.SubTreeFileSystem(path, fs.LocalFileSystem())
        file_system, path = fs.FileSystem.from_uri(
            f"s3:{path}" if scheme == "s3a" else self.folder
        )
        return fs.SubTreeFileSystem(path, file_system)

    def _read(self, path: str) -> Iterator[bytes]:
        with self._files.open_input_file(path) as file:
            yield from iter(
                partial(file.read, min(_COPY_BUFFER_BYTES, file.size())), b""
            )

    def _save_named(self, subfolder: str, name: str, chunks: Iterable[bytes]) -> None:
        disk_name = _name_on_disk(name)
        if disk_name != _escape_name(name):
            self._save(
                subfolder + disk_name + _FULL_NAME_SUFFIX, [_escape_name(name).encode()]
            )
        self._save(subfolder + disk_name, chunks)

    def _save(self, path: str, chunks: Iterable[bytes]) -> None:
        temp_path = f"{self.scratch_name}/unfinished-{uuid.uuid4().hex}"
        with self._files.open_output_stream(temp_path) as file:
            file.writelines(chunks)
        self._files.move(temp_path, path)


def _unescape_name(name: Column) -> Column:
    url_encoded = replace(
        regexp_replace(name, "%(?![0-9A-F]{2})", "%25"), lit("+"), lit("%2B")
    )
    return when(name.contains("%"), url_decode(url_encoded)).otherwise(name)


@dataclass(frozen=True)
class TextFolder:
    """Reader for the text files in ``folder`` that match the glob ``pattern``, including subfolders if ``recursive``.

    If ``names`` is set, only those files are opened.
    """

    spark: SparkSession
    folder: str
    pattern: str
    recursive: bool = False
    names: Collection[str] | None = None

    def lines(self) -> DataFrame:
        """Return one row per line, with ``file_name`` and ``line_text`` columns."""
        return self._with_file_name(self._scan(self.pattern, self.names)).select(
            "file_name", "line_text"
        )

    def numbered_lines(self) -> DataFrame:
        """Return :meth:`lines` with a 1-based ``line_no`` within each file.

        The files are read once and checkpointed, so the caller can safely overwrite them. A large file
        is read in splits by multiple tasks. Row IDs are consecutive within a split, so offsetting them
        by the cumulative line count of the preceding splits numbers the lines without sorting them.
        """
        scanned = checkpoint(
            self._scan(self.pattern, self.names).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        lines_before = F.sum("lines").over(
            Window.partitionBy("path").orderBy("split")
        ) - col("lines")
        split_offsets = (
            scanned.groupBy("path", "split")
            .agg(F.min("row").alias("first_row"), count("*").alias("lines"))
            .select(
                "path", "split", (lines_before - col("first_row") + 1).alias("shift")
            )
        )
        numbered = scanned.join(
            broadcast_if_small(self._with_file_name(split_offsets)), ["path", "split"]
        )
        return numbered.selectExpr("file_name", "row + shift AS line_no", "line_text")

    def _scan(self, pattern: str, names: Collection[str] | None = None) -> DataFrame:
        reader = self.spark.read.schema("line_text string")
        lines = reader.text(
            self.folder,
            lineSep="\n",
            pathGlobFilter=pattern,
            recursiveFileLookup=self.recursive,
        )
        if names is not None:
            lines = lines.where(
                _unescape_name(col("_metadata.file_name")).isin(
                    list(map(_name_on_disk, names))
                )
            )
        return lines.selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS split",
            "line_text",
        )

    def _with_file_name(self, df: DataFrame) -> DataFrame:
        """Derive ``file_name`` from ``path``, decoding twice because Spark URL-encodes the already escaped name."""
        escaped = _unescape_name(substring_index("path", "/", -1))
        full_names = self._scan(self.pattern + _FULL_NAME_SUFFIX)
        if full_names.inputFiles():
            data_path = left("path", length("path") - len(_FULL_NAME_SUFFIX)).alias(
                "path"
            )
            full_names = broadcast_if_small(
                full_names.select(data_path, col("line_text").alias("full_name"))
            )
            df = df.join(full_names, "path", "left")
            escaped = coalesce("full_name", escaped)
        return df.withColumn("file_name", escaped).withColumn(
            "file_name", _unescape_name(col("file_name"))
        )
