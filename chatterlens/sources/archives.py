"""Reading uploaded archives, ZIP files and unzipped export folders, into the entries table.

Spark has no reader for archives.  A first pass lists each archive's entries, from
the ZIP's directory or the folder tree, and deals them out in splits of bounded
size, so that a large archive is read by many tasks.  The second pass opens the
splits, through seekable files and without copies on disk.  An archive that can't
be opened is reported and gives no entries; an entry that can't be read is left out
alone.
"""

from __future__ import annotations

import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.sources.sinks import stored_dataset

#: Text that a split holds, if it has more than one entry.
SPLIT_BYTES = 32 << 20
#: Entries leave a task in batches of at most so many rows, and about so many characters.
BATCH_ROWS, BATCH_CHARS = 256, 16 << 20
#: What damaged, encrypted and unknown archives raise.
UNREADABLE = (zipfile.BadZipFile, zlib.error, OSError, EOFError, ValueError, RuntimeError, NotImplementedError)

SPLITS = "archive_path string, is_folder boolean, numbers array<int>, paths array<string>, bytes long, problem string"
ENTRIES = "archive_path string, entry_no int, path string, kind string, body string"


def _location(root: str):
    """The file system that holds ``root``, and the folder's path in it."""
    from pyarrow import fs
    filesystem, path = fs.FileSystem.from_uri(root)
    return filesystem, path.rstrip("/")


def _listed(filesystem, path: str, is_folder: bool) -> list[tuple[int, str, int]]:
    """Number, path and size of an archive's entries; if a path repeats, the last entry counts."""
    if not is_folder:
        with filesystem.open_input_file(path) as file, zipfile.ZipFile(file) as archive:
            last = {info.filename: (no, info.filename, info.file_size) for no, info in enumerate(archive.infolist())}
            return sorted(last.values())
    from pyarrow import fs
    path = path.rstrip("/")
    found = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
    names = sorted((file.path[len(path) + 1:] + ("" if file.is_file else "/"), file.size or 0) for file in found)
    return [(no, name, size) for no, (name, size) in enumerate(names)]


def _splits(root: str):
    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = _location(root)
        for batch in batches:
            for archive, is_folder in zip(batch.archive_path, batch.is_folder):
                rows, problem = [], None
                try:
                    for no, name, size in _listed(filesystem, f"{base}/{archive}", is_folder):
                        if not rows or rows[-1][2] + size > SPLIT_BYTES:
                            rows.append([[], [], 0])
                        rows[-1][0].append(no)
                        rows[-1][1].append(name)
                        rows[-1][2] += size
                except UNREADABLE as error:
                    rows, problem = [], f"{type(error).__name__}: {error}"
                yield pd.DataFrame([(archive, is_folder, *row, problem) for row in rows or [([], [], 0)]],
                                   columns=["archive_path", "is_folder", "numbers", "paths", "bytes", "problem"])

    return plan


def _readable(filesystem, path: str, is_folder: bool, numbers: list[int], paths: list[str]) -> Iterator[tuple]:
    """Number, path, kind and text of the entries that can be read."""
    if is_folder:
        for no, name in zip(numbers, paths):
            if name.endswith("/"):
                yield no, name[:-1], "dir", None
                continue
            try:
                with filesystem.open_input_file(f"{path.rstrip('/')}/{name}") as file:
                    body = file.read()
            except UNREADABLE:
                continue
            yield no, name, "file", body.decode("utf-8", "replace")
        return
    with filesystem.open_input_file(path) as file, zipfile.ZipFile(file) as archive:
        entries = archive.infolist()
        for no in numbers:
            info = entries[no]
            try:
                body = None if info.is_dir() else archive.read(info).decode("utf-8", "replace")
            except UNREADABLE:
                continue
            yield no, info.filename, "dir" if info.is_dir() else "file", body


def _read(root: str):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = _location(root)
        for batch in batches:
            rows, held = [], 0
            for split in batch.itertuples():
                for entry in _readable(filesystem, f"{base}/{split.archive_path}", split.is_folder, split.numbers, split.paths):
                    rows.append((split.archive_path, *entry))
                    held += len(entry[3] or "")
                    if len(rows) >= BATCH_ROWS or held >= BATCH_CHARS:
                        yield pd.DataFrame(rows, columns=["archive_path", "entry_no", "path", "kind", "body"])
                        rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=["archive_path", "entry_no", "path", "kind", "body"])

    return read


class ArchiveScan:
    """The ``archives`` (``archive_path``, ``is_folder``) below the folder ``root``, listed below ``work``.

    Entry numbers follow the ZIP's directory or, in folders, the order of paths.
    """

    def __init__(self, archives: DataFrame, root: str, work: str):
        spark = archives.sparkSession
        n = archives.count()
        dealt = archives.select("archive_path", "is_folder").repartition(max(1, min(n, spark.sparkContext.defaultParallelism * 8)))
        self._splits = stored_dataset(dealt.mapInPandas(_splits(root), SPLITS), work)
        self._root = root

    def entries(self) -> DataFrame:
        """``archive_path, entry_no, path, kind, body`` of every entry that can be read.

        A task reads about `SPLIT_BYTES`, and so the splits of many small archives.
        """
        splits = self._splits.where(F.size("numbers") > 0)
        n, size = splits.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
        tasks = max(size // SPLIT_BYTES, splits.sparkSession.sparkContext.defaultParallelism * 4)
        return splits.repartition(max(1, min(n, tasks))).mapInPandas(_read(self._root), ENTRIES)

    def unreadable(self) -> DataFrame:
        """``archive_path, problem`` of the archives that can't be opened."""
        return self._splits.where(F.col("problem").isNotNull()).select("archive_path", "problem")


def find_zip_archives(spark: SparkSession, root: str) -> DataFrame:
    """All ZIP files at any depth below ``root``, as `ArchiveScan` takes them."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.[zZ][iI][pP]").option(
        "recursiveFileLookup", "true").load(root).select(F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))).alias("path"))
    return files.select(F.substring_index("path", root.rstrip("/").split(":", 1)[-1].lstrip("/") + "/", -1).alias("archive_path"),
                        F.lit(False).alias("is_folder"))
