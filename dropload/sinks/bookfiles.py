"""Write each delivered workbook as a CSV file of its own, under its own header."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from dropload.session import checkpoint_root
from dropload.sources.listing import storage
from dropload.sources.workbooks import iter_xlsb, iter_xlsx, with_blank_rows

REPORT = pa.schema([("load_date", pa.date32()), ("rel_path", pa.string()), ("data_rows", pa.int64()), ("error", pa.string())])


def book_rows(blob: bytes, binary: bool = False) -> list[list[str | None]]:
    """All rows of all sheets in order, each sheet from its row 1 to its last row with a value."""
    found = []
    for _, rows in (iter_xlsb if binary else iter_xlsx)(blob):
        sheet, last = [], 0
        for _, cells in with_blank_rows(rows):
            sheet.append([cells.get(i) for i in range(max(cells, default=-1) + 1)])
            if any(text is not None for text in sheet[-1]):
                last = len(sheet)
        found += sheet[:last]
    return found


def book_csv(rows: list[list[str | None]]) -> str:
    """CSV text with the first row as header, and an unnamed first column that numbers the others from 0."""
    out = io.StringIO()
    lines = csv.writer(out, lineterminator="\n")
    width = max(map(len, rows), default=0)
    for number, row in enumerate(rows, -1):
        lines.writerow(["" if number < 0 else number, *row, *[None] * (width - len(row))])
    return out.getvalue()


def _put(system: fs.FileSystem, path: str, text: str) -> None:
    """Write a file so that readers see all of it or none."""
    system.create_dir(path.rpartition("/")[0], recursive=True)
    with system.open_output_stream(f"{path}.part") as file:
        file.write(text.encode(errors="replace"))
    system.move(f"{path}.part", path)


def write_workbook_csv(files: DataFrame, target: str, binary: bool = False) -> DataFrame:
    """Write ``target/<load_date>/<rel_path>.csv`` in UTF-8 for every workbook of ``files``, where the files are.

    Returns a row for each workbook: load_date, rel_path, data_rows, and error,
    which is null unless the workbook cannot be read; such a one gets no file.
    Writing a workbook again replaces its file.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = storage(target)
        for batch in batches:
            report = []
            for day, path, content in zip(*(batch.column(name) for name in ("load_date", "rel_path", "content"))):
                day, path = day.as_py(), path.as_py()
                try:
                    rows = book_rows(content.as_py() or b"", binary)
                except Exception as exc:  # whatever is wrong with the file goes into the report
                    report.append((day, path, None, f"{type(exc).__name__}: {exc}"[:300]))
                    continue
                _put(system, f"{base}/{day}{path}.csv", book_csv(rows))
                report.append((day, path, max(0, len(rows) - 1), None))
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*report), REPORT)] if report else
                                  [pa.array([], f.type) for f in REPORT], schema=REPORT)

    checkpoint_root(files.sparkSession)
    return files.select("load_date", "rel_path", "content").mapInArrow(
        write, "load_date date, rel_path string, data_rows long, error string").checkpoint()
