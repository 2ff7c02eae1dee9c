"""XML documents: row elements as tag-to-text maps, root children, and audits.

Parsing runs in ``mapInArrow`` with the expat-based incremental parser, which
honours the declared encoding and decodes entities.  A document is all or
nothing: rows are only emitted after the whole document parsed, so a broken
record quarantines its document instead of silently truncating it.  Each row
carries a ``fields`` map (child tag to text); jobs project and type columns
from it with built-in expressions.
"""

from __future__ import annotations

import io
import re
import xml.etree.ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropload.sources.archives import open_members, single_rows

ROWS_SCHEMA = (
    "rel_path string, load_date date, member string, row_no bigint, "
    "fields map<string,string>, status string, error string"
)
AUDIT_SCHEMA = (
    "rel_path string, load_date date, member string, well_formed boolean, "
    "encoding string, root string, rows bigint, error string"
)

_DECL = re.compile(rb"""^\s*<\?xml[^>]*?encoding\s*=\s*["']([A-Za-z0-9._:-]+)["']""")


def declared_encoding(data: bytes) -> str:
    """Encoding named in the XML declaration, upper-cased; 'UTF-8' if none."""
    if data.startswith(b"\xef\xbb\xbf"):
        data = data[3:]
    m = _DECL.match(data[:512])
    return m.group(1).decode("ascii").upper() if m else "UTF-8"


def _local(tag) -> str:
    return tag.rsplit("}", 1)[-1] if isinstance(tag, str) else ""


def _text(elem):
    t = elem.text
    return t if t else None


# Documents above this size are checked in a first pass and then streamed,
# instead of holding all their rows until the document is known to be whole.
STREAM_BYTES = 32 * 1024 * 1024
#: Values of rows that a task hands on at once.
VALUES_AT_ONCE = 50_000


def iter_rows(data: bytes, row_tag: str | None, lower_keys: bool = False):
    """Yield each row of one document as {tag: text}.

    With ``row_tag`` every element of that tag is a row; with None every child
    of the root is a row, whatever its tag.  Raises ET.ParseError when the
    document is not well-formed (possibly after some rows were yielded).
    """
    depth = 0
    for event, elem in ET.iterparse(io.BytesIO(data), events=("start", "end")):
        if event == "start":
            depth += 1
            continue
        depth -= 1
        tag = _local(elem.tag)
        is_row = (depth == 1) if row_tag is None else (tag == row_tag)
        if is_row:
            fields = {}
            for child in elem:
                key = _local(child.tag)
                fields[key.lower() if lower_keys else key] = _text(child)
            yield fields
            elem.clear()
        elif depth == 1:
            elem.clear()


def check_well_formed(data: bytes) -> None:
    """Raise ET.ParseError unless the document parses; keeps no elements."""
    for _, elem in ET.iterparse(io.BytesIO(data), events=("end",)):
        elem.clear()


def document_rows(data: bytes, row_tag: str | None, lower_keys: bool = False):
    """All-or-nothing rows of one document: an iterable, or ET.ParseError.

    Small documents are parsed once and their rows held; large ones are
    checked first and then streamed, so memory stays bounded.
    """
    if len(data) <= STREAM_BYTES:
        return list(iter_rows(data, row_tag, lower_keys))
    check_well_formed(data)
    return iter_rows(data, row_tag, lower_keys)


def parse_rows(data: bytes, row_tag: str | None, lower_keys: bool = False) -> list:
    return list(document_rows(data, row_tag, lower_keys))


def _rows_stream(batches, row_tag, lower_keys, tag_col=None):
    schema = pa.schema(
        [
            ("rel_path", pa.string()),
            ("load_date", pa.date32()),
            ("member", pa.string()),
            ("row_no", pa.int64()),
            ("fields", pa.map_(pa.string(), pa.string())),
            ("status", pa.string()),
            ("error", pa.string()),
        ]
    )
    cols, held = {n: [] for n in schema.names}, 0

    def add(path, day, member, no, fields, status, error):
        cols["rel_path"].append(path)
        cols["load_date"].append(day)
        cols["member"].append(member)
        cols["row_no"].append(no)
        cols["fields"].append(None if fields is None else list(fields.items()))
        cols["status"].append(status)
        cols["error"].append(error)

    def flush():
        nonlocal cols
        out = pa.RecordBatch.from_pydict(cols, schema=schema)
        cols = {n: [] for n in schema.names}
        return out

    for batch in batches:
        for path, day, member, data, *own_tag in single_rows(batch):
            tag = own_tag[0] if tag_col else row_tag
            try:
                rows = document_rows(data or b"", tag, lower_keys)
            except Exception as exc:
                add(path, day, member, None, None, "malformed", str(exc)[:500])
                continue
            for i, fields in enumerate(rows, start=1):
                add(path, day, member, i, fields, "ok", None)
                held += len(fields) + 1
                if held >= VALUES_AT_ONCE:
                    yield flush()
                    held = 0
    if cols["rel_path"]:
        yield flush()


def xml_rows(docs: DataFrame, row_tag: str | None, lower_keys: bool = False, tag_col: str | None = None) -> DataFrame:
    """Row elements of XML documents.

    ``docs`` has rel_path, load_date, member and content (one XML document per
    row).  Output: rel_path, load_date, member, row_no (1-based), fields
    (map of child tag to text; empty children are null, the last repeated child
    wins, attributes are ignored), status ('ok' or 'malformed') and error.
    A malformed document gives one row with status 'malformed' and no fields.
    With ``tag_col`` each document's row tag is read from that column.
    """
    cols = ["rel_path", "load_date", "member", "content"] + ([tag_col] if tag_col else [])
    src = docs.select(*cols)
    return src.mapInArrow(lambda it: _rows_stream(it, row_tag, lower_keys, tag_col), ROWS_SCHEMA)


def rows_ok(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("status") == "ok").drop("status", "error")


def document_failures(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("status") != "ok").select("rel_path", "load_date", "member", "status", "error")


def audit_document(data: bytes):
    """(well_formed, declared encoding, root tag, number of root children, error) of one document."""
    root, rows, err = None, None, None
    try:
        depth, n = 0, 0
        for event, elem in ET.iterparse(io.BytesIO(data), events=("start", "end")):
            if event == "start":
                depth += 1
                if depth == 1:
                    root = _local(elem.tag)
                elif depth == 2:
                    n += 1
            else:
                depth -= 1
                if depth == 1:
                    elem.clear()
        rows = n
    except Exception as exc:
        root, rows, err = None, None, str(exc)[:500]
    return err is None, declared_encoding(data), root, rows, err


_AUDIT_ARROW = pa.schema(
    [
        ("rel_path", pa.string()),
        ("load_date", pa.date32()),
        ("member", pa.string()),
        ("well_formed", pa.bool_()),
        ("encoding", pa.string()),
        ("root", pa.string()),
        ("rows", pa.int64()),
        ("error", pa.string()),
    ]
)


def _audit_stream(batches):
    for batch in batches:
        out = {n: [] for n in _AUDIT_ARROW.names}
        for path, day, member, data in single_rows(batch):
            for k, v in zip(_AUDIT_ARROW.names, (path, day, member, *audit_document(data or b""))):
                out[k].append(v)
        yield pa.RecordBatch.from_pydict(out, schema=_AUDIT_ARROW)


def _archive_audit_stream(batches, max_member_bytes):
    for batch in batches:
        out = {n: [] for n in _AUDIT_ARROW.names}
        for path, day, blob in single_rows(batch):
            members, err = open_members(blob or b"", max_member_bytes)
            for name, _, data in members or []:
                if name.lower().endswith(".xml"):
                    for k, v in zip(_AUDIT_ARROW.names, (path, day, name, *audit_document(data))):
                        out[k].append(v)
        yield pa.RecordBatch.from_pydict(out, schema=_AUDIT_ARROW)


def archive_xml_audit(files: DataFrame, max_member_bytes: int | None = None) -> DataFrame:
    """:func:`xml_audit` of the '.xml' members of readable archives, unzipped and checked in one pass."""
    return files.select("rel_path", "load_date", "content").mapInArrow(
        lambda it: _archive_audit_stream(it, max_member_bytes), AUDIT_SCHEMA
    )


def xml_audit(docs: DataFrame) -> DataFrame:
    """Per document: well_formed, declared encoding, root tag and number of root children."""
    src = docs.select("rel_path", "load_date", "member", "content")
    return src.mapInArrow(_audit_stream, AUDIT_SCHEMA)


def is_xml_member(member: F.Column) -> F.Column:
    return F.lower(member).endswith(".xml")


def _archive_rows_stream(batches, row_tag, lower_keys, tag_col, max_member_bytes):
    schema = pa.schema(
        [
            ("rel_path", pa.string()),
            ("load_date", pa.date32()),
            ("member", pa.string()),
            ("row_no", pa.int64()),
            ("fields", pa.map_(pa.string(), pa.string())),
            ("status", pa.string()),
            ("error", pa.string()),
        ]
    )
    cols, held = {n: [] for n in schema.names}, 0

    def add(path, day, member, no, fields, status, error):
        for k, v in zip(schema.names, (path, day, member, no, None if fields is None else list(fields.items()),
                                       status, error)):
            cols[k].append(v)

    for batch in batches:
        for path, day, blob, *own_tag in single_rows(batch):
            tag = own_tag[0] if tag_col else row_tag
            members, err = open_members(blob or b"", max_member_bytes)
            if err is not None:
                add(path, day, None, None, None, "unreadable", err)
                continue
            for name, _, data in members:
                if not name.lower().endswith(".xml"):
                    continue
                try:
                    rows = document_rows(data, tag, lower_keys)
                except Exception as exc:
                    add(path, day, name, None, None, "malformed", str(exc)[:500])
                    continue
                for i, fields in enumerate(rows, start=1):
                    add(path, day, name, i, fields, "ok", None)
                    held += len(fields) + 1
                    if held >= VALUES_AT_ONCE:
                        yield pa.RecordBatch.from_pydict(cols, schema=schema)
                        cols, held = {n: [] for n in schema.names}, 0
    yield pa.RecordBatch.from_pydict(cols, schema=schema)


def archive_xml_rows(files: DataFrame, row_tag: str | None, lower_keys: bool = False, tag_col: str | None = None,
                     max_member_bytes: int | None = None) -> DataFrame:
    """Row elements of the '.xml' members of ZIP archives, unzipped and parsed in one pass.

    Same output as :func:`xml_rows` over expanded members, plus one
    'unreadable' row (null member) per archive that does not open or whose
    members fail their CRC.  Decompressed documents never leave the Python
    worker, which halves the Arrow traffic of a separate unzip stage.
    """
    cols = ["rel_path", "load_date", "content"] + ([tag_col] if tag_col else [])
    return files.select(*cols).mapInArrow(
        lambda it: _archive_rows_stream(it, row_tag, lower_keys, tag_col, max_member_bytes), ROWS_SCHEMA
    )
