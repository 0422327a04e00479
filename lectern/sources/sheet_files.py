"""A Spark sink that writes one CSV file per sheet, each with columns of its own.

Spark's file writers give all files the same columns. This one takes rows of cells,
``(folder, sheet, cells)``, and writes the rows of each sheet in the order they come in to
``<path>/<folder>/<sheet>.csv``. Rows of a sheet must stand together in one task, as
after ``repartition`` by sheet and ``sortWithinPartitions``.

Tasks write to a staging folder, and whole files are moved into place when all tasks are
done. So a lost task is simply repeated, and a stopped job leaves no sheet half-written.
Existing sheets of the same name are replaced; others stay.
"""

from __future__ import annotations

import csv
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

from pyarrow import fs
from pyspark.sql import DataFrame, Row
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

#: Sheets are sent to storage in pieces of about so many characters.
_BUFFER_CHARS = 1 << 20


@dataclass
class WrittenSheets(WriterCommitMessage):
    """Files that one task finished: where they lie and where they belong."""

    files: list[tuple[str, str]]


class SheetWriter(DataSourceWriter):
    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.staging = f"_staging-{uuid.uuid4().hex}"

    def _storage(self) -> tuple[fs.FileSystem, str]:
        if "://" not in self.path and not self.path.startswith("file:"):
            return fs.LocalFileSystem(), self.path
        local = self.path.removeprefix("file:").lstrip("/")
        return (fs.LocalFileSystem(), f"/{local}") if self.path.startswith("file:") else fs.FileSystem.from_uri(self.path)

    def write(self, iterator: Iterator[Row]) -> WrittenSheets:
        storage, root = self._storage()
        attempt = f"{root}/{self.staging}/{uuid.uuid4().hex}"
        storage.create_dir(attempt)
        files = []
        for (folder, sheet), rows in groupby(iterator, key=lambda row: (row["folder"], row["sheet"])):
            staged = f"{attempt}/{len(files)}.csv"
            with storage.open_output_stream(staged) as out:
                text = io.StringIO()
                lines = csv.writer(text, lineterminator="\n")
                for row in rows:
                    lines.writerow(row["cells"])
                    if text.tell() >= _BUFFER_CHARS:
                        out.write(text.getvalue().encode())
                        text.seek(0)
                        text.truncate()
                out.write(text.getvalue().encode())
            files.append((staged, f"{root}/{folder}/{sheet}.csv"))
        return WrittenSheets(files)

    def commit(self, messages: list[WrittenSheets | None]) -> None:
        storage, root = self._storage()
        files = [file for message in messages if message for file in message.files]
        for folder in {target.rsplit("/", 1)[0] for _, target in files}:
            storage.create_dir(folder)
        for staged, target in files:
            storage.move(staged, target)
        self._clear(storage, root)

    def abort(self, messages: list[WrittenSheets | None]) -> None:
        self._clear(*self._storage())

    def _clear(self, storage: fs.FileSystem, root: str) -> None:
        if storage.get_file_info(f"{root}/{self.staging}").type == fs.FileType.Directory:
            storage.delete_dir(f"{root}/{self.staging}")


class SheetFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "sheet_files"

    def writer(self, schema: StructType, overwrite: bool) -> SheetWriter:
        return SheetWriter(self.options["path"])


def write_sheets(rows: DataFrame, path: str) -> None:
    """Writes rows (folder, sheet, position, cells) as a file per sheet, in order of position."""
    rows.sparkSession.dataSource.register(SheetFiles)
    ordered = rows.repartition("folder", "sheet").sortWithinPartitions("folder", "sheet", "position")
    ordered.select("folder", "sheet", "cells").write.format(SheetFiles.name()).mode("append").save(path)
