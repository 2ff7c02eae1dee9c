"""Changes between deliveries of the same archive, on small made-up deliveries."""

import io
import json
import re
import xml.etree.ElementTree as ET
import zipfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from dropload.plans.history import DATASETS
from dropload.plans.redeliveries import redelivery_changes
from dropload.plans.xmlfeeds import ROW_TAGS
from tests.builders import write_drop, zip_bytes

COST, STOCK = "/comissao/tabela_zfat_1.zip", "/historico/hist_estoque_1_1.zip"
RULES = [("custo", 1, "/comissao/tabela_zfat_*.zip", "custo"), ("historico_estoque", 2, "/historico/hist_estoque_*_*.zip", "historico_estoque")]


def xml(*rows, member="a.xml"):
    return zip_bytes({member: f"<NewDataSet>{''.join(f'<zfat>{r}</zfat>' for r in rows)}</NewDataSet>".encode()})


def stock(*records, member="a.json"):
    return zip_bytes({member: ('{"T_DADOS": [' + ",".join(records) + "]}").encode()})


def changes(spark, folder, rows):
    write_drop(folder, rows, feed_rules=RULES)
    found = redelivery_changes(spark, folder).collect()
    return sorted((r.feed, r.rel_path, r.load_date.day, r.previous_date.day, r.added, r.removed, r.kept) for r in found)


def test_changes_between_deliveries(spark, tmp_tables):
    one, two = "<a>1</a><b>x</b>", "<a>2</a>"
    assert changes(spark, tmp_tables, [
        (COST, "2026-10-01", xml(one, one, two)),
        (COST, "2026-10-02", b"broken"),
        (COST, "2026-10-03", xml("<b>x</b><a>1</a><c/>", "<a>2 </a>", member="other.xml")),  # one kept; a space more is another value
        (COST, "2026-10-03", xml("<b>x</b><a>1</a><c/>", "<a>2 </a>", member="other.xml")),
        (COST, "2026-10-05", zip_bytes({"leiame.txt": b"x", "a.xml": b"<NewDataSet><zfat>"})),
        (COST, "2026-10-06", xml(one)),
        ("/comissao/tabela_zfat_2.zip", "2026-10-06", xml(one)),
        ("/geral/leiame.txt", "2026-10-06", b"x"), ("/geral/leiame.txt", "2026-10-07", b"x"),
        (STOCK, "2026-10-01", stock('{"Q": 12.50, "L": "1", "N": null}', '{"Q": 100}', '{"Q": "7"}', '{"Q": ""}', '{"O": {"a": 1, "b": [1.0]}}')),
        (STOCK, "2026-10-02", stock('{"L": "1", "Q": 12.5}', '{"Q": 1e2}', '{"Q": 7}', "{}", '{"O": {"b": [1], "a": 1}}')),
        (STOCK, "2026-10-03", stock('{"L": "1", "Q": 12.5}', '{"Q": 1e2}', '{"Q": 7}', "{}", '{"O": {"b": [1], "a": 1}}', member="b.JSON")),
    ]) == [
        ("custo", COST, 3, 1, 1, 2, 1), ("custo", COST, 5, 3, 0, 2, 0), ("custo", COST, 6, 5, 1, 0, 0),
        ("historico_estoque", STOCK, 2, 1, 2, 2, 3), ("historico_estoque", STOCK, 3, 2, 0, 0, 5),
    ]


def test_no_path_delivered_again(spark, tmp_tables):
    assert changes(spark, tmp_tables, [(COST, "2026-10-01", xml("<a>1</a>"))]) == []


def plain(folder):
    """The same counts with one Counter per archive, on one machine."""
    rules = [(r["feed"], re.compile(re.escape(r["pattern"]).replace(r"\*", "[^/]*"))) for r in pq.read_table(f"{folder}/feed_rules.parquet").to_pylist()]
    archives = {}
    for r in pq.read_table(f"{folder}/drop_files.parquet").to_pylist():
        feed = next((f for f, pattern in rules if pattern.fullmatch(r["rel_path"])), None)
        if feed not in ROW_TAGS and feed not in DATASETS:
            continue
        try:
            with zipfile.ZipFile(io.BytesIO(r["content"])) as zf:
                members = {n: zf.read(n) for n in zf.namelist() if not n.endswith("/")}
        except Exception:
            continue
        found = Counter()
        for name, data in members.items():
            try:
                if feed in DATASETS and name.lower().endswith(".json"):
                    records = json.loads(data)["T_DADOS"]
                    found.update(frozenset((k, type(v) is str, v) for k, v in x.items() if v is not None) for x in records)
                elif feed in ROW_TAGS and name.lower().endswith(".xml"):
                    records = ET.fromstring(data).iter(ROW_TAGS[feed])
                    found.update([frozenset({c.tag: c.text for c in x}.items() - {(c.tag, None) for c in x}) for x in records])
            except (ValueError, KeyError, TypeError, ET.ParseError):
                pass
        archives.setdefault((feed, r["rel_path"]), {})[r["load_date"]] = found
    for (feed, path), days in archives.items():
        for old, new in zip(sorted(days), sorted(days)[1:]):
            kept = (days[old] & days[new]).total()
            yield feed, path, new, old, days[new].total() - kept, days[old].total() - kept, kept


@pytest.mark.parametrize("name", ["odd", "sf0.1"])
def test_changes_equal_a_plain_version(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    want = sorted(plain(folder))
    assert want and sorted(tuple(r) for r in redelivery_changes(spark, folder).collect()) == want
