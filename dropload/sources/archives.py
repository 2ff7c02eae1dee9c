"""ZIP archives: expand every delivered archive into one row per member.

Decompression runs in ``mapInArrow`` on the executors, one archive at a time,
so parallelism comes from the number of archives.  An archive is readable when
its central directory can be read and every member decompresses with a
matching CRC; otherwise it yields a single report row and no members.  Members
of a large archive are checked block by block and then read one at a time, so
its size does not matter.  Only a caller's ``max_member_bytes`` rejects large members.
"""

from __future__ import annotations

import hashlib
import io
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BATCH_BYTES = 4 * 1024 * 1024
_CHECK_BYTES = 1024 * 1024
#: Decompressed bytes of one archive that are held between its check and their use.
KEPT_BYTES = 64 * 1024 * 1024

MEMBER_SCHEMA = (
    "rel_path string, load_date date, member string, member_index int, size bigint, "
    "md5 string, content binary, status string, error string"
)


def single_rows(batch: pa.RecordBatch):
    """The rows of ``batch`` as Python values, one at a time, so that its files are not all held twice."""
    for row in zip(*batch.columns):
        yield [value.as_py() for value in row]


def open_members(blob: bytes, max_member_bytes: int | None = None):
    """Return (iterator of (name, index, bytes), None) or (None, error).

    All members are checked before the first is handed out.  Those that fit
    into ``KEPT_BYTES`` together are kept from the check, so they are decompressed once.
    """
    if not blob:
        return None, "empty file"
    try:
        zf = zipfile.ZipFile(io.BytesIO(blob))
        infos = zf.infolist()
    except Exception as exc:  # unreadable directory
        return None, f"bad archive: {exc}"
    files = [(i, info) for i, info in enumerate(infos) if not info.is_dir()]
    kept, room = {}, KEPT_BYTES
    for i, info in files:
        if max_member_bytes is not None and info.file_size > max_member_bytes:
            return None, f"member {info.filename} exceeds {max_member_bytes} bytes"
        try:
            with zf.open(info) as member:
                if info.file_size <= room:
                    kept[i] = member.read()
                    room -= len(kept[i])
                while member.read(_CHECK_BYTES):
                    pass
        except Exception as exc:  # CRC mismatch, truncated data
            return None, f"bad member {info.filename}: {exc}"
    return ((info.filename, i, kept.pop(i) if i in kept else zf.read(info)) for i, info in files), None


def _expand(batches, max_member_bytes: int | None, with_content: bool):
    cols = {k: [] for k in ("rel_path", "load_date", "member", "member_index", "size", "md5", "content", "status", "error")}
    held = 0

    def flush():
        nonlocal cols, held
        tbl = pa.RecordBatch.from_pydict(
            cols,
            schema=pa.schema(
                [
                    ("rel_path", pa.string()),
                    ("load_date", pa.date32()),
                    ("member", pa.string()),
                    ("member_index", pa.int32()),
                    ("size", pa.int64()),
                    ("md5", pa.string()),
                    ("content", pa.binary()),
                    ("status", pa.string()),
                    ("error", pa.string()),
                ]
            ),
        )
        cols = {k: [] for k in cols}
        held = 0
        return tbl

    for batch in batches:
        for path, day, blob in single_rows(batch):
            members, err = open_members(blob or b"", max_member_bytes)
            rows = members if members is not None else [(None, None, None)]
            for name, idx, data in rows:
                cols["rel_path"].append(path)
                cols["load_date"].append(day)
                cols["member"].append(name)
                cols["member_index"].append(idx)
                cols["size"].append(None if data is None else len(data))
                cols["md5"].append(None if data is None else hashlib.md5(data).hexdigest())
                cols["content"].append(data if with_content else None)
                cols["status"].append("ok" if err is None else "unreadable")
                cols["error"].append(err)
                held += len(data) if (data is not None and with_content) else 64
                if held >= _BATCH_BYTES:
                    yield flush()
    if cols["rel_path"]:
        yield flush()


def expand_zip(
    files: DataFrame,
    max_member_bytes: int | None = None,
    with_content: bool = True,
) -> DataFrame:
    """One row per member of each archive in ``files`` (rel_path, load_date, content).

    Columns: rel_path, load_date, member, member_index, size, md5, content,
    status ('ok' or 'unreadable'), error.  Unreadable archives give one row with
    null member.  Folder entries are skipped.
    """
    src = files.select("rel_path", "load_date", "content")
    return src.mapInArrow(lambda it: _expand(it, max_member_bytes, with_content), MEMBER_SCHEMA)


def members_ok(expanded: DataFrame) -> DataFrame:
    return expanded.filter(F.col("status") == "ok").drop("status", "error")


def archive_failures(expanded: DataFrame) -> DataFrame:
    """Report rows: one per unreadable archive."""
    return expanded.filter(F.col("status") != "ok").select("rel_path", "load_date", "status", "error")


def zip_readable(blob: bytes, max_member_bytes: int | None = None) -> bool:
    members, err = open_members(blob, max_member_bytes)
    return err is None
