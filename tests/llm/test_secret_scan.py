"""All credentials here are made up for the tests."""

import random
import re

from dropload.llm.secret_scan import find_secrets, infer_automaton, learn_formats
from tests.llm.texts import ODD, documents, prose

HEX, SIGNS = "0123456789abcdef", "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789"


def invented_key(rng):
    return "zk_" + "".join(rng.choices(SIGNS, k=32))


def plain(text):
    """What the three patterns find, each applied on its own."""
    text, found = text or "", []
    assign = re.compile(r"""(?a:(?i:(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)))""")
    found += [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(("assign", "access", "hex")[k], s, e) for s, k, e in sorted(found)]


def test_patterns_equal_a_plain_version(spark):
    rng = random.Random(2)
    parts = ["token", "API_KEY", "apikey", "Passwd", "secret", "=", ":", '"', "'", " ", "AKIA", "ABCDEFGH12345678", "abc", "é", "\n", "ſecret"]
    texts = ["".join(rng.choices(parts + ["".join(rng.choices(HEX, k=26))], k=30)) for _ in range(400)] + ODD
    docs = documents(spark, texts)
    rows = find_secrets(docs, learn_formats(docs.limit(0))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [(s["kind"], s["start"], s["end"]) for s in row["secrets"]] == plain(texts[row["doc_id"]])


def test_bare_credentials_of_a_learned_format_are_found(spark):
    rng = random.Random(4)
    labelled = [f'{prose(i, 20)} api_key = "{invented_key(rng)}" {prose(900 + i, 5)}' for i in range(150)]
    long_words = "kalomitensurevodprakalomiten"
    ordinary = [f"{prose(i, 9)} {''.join(rng.choices(['ka', 'lo', 'mi', 'ten', 'sur'], k=12))} /data/files/{prose(i, 3).replace(' ', '/')}/"
                f"{rng.randrange(10**16, 10**17)} {long_words}" for i in range(300)]
    bare = [f"{prose(i, 9)} ({invented_key(rng)}). {prose(i, 4)}" for i in range(40)]
    texts = labelled + ordinary + bare
    docs = documents(spark, texts)
    found = {r["doc_id"]: r["secrets"] for r in find_secrets(docs, learn_formats(docs)).collect()}
    assert all([s["kind"] for s in found[i]] == ["assign"] for i in range(150))
    assert not any(found[i] for i in range(150, 450))
    for i in range(450, 490):
        secret, = found[i]
        assert secret["kind"] == "format" and texts[i][secret["start"]:secret["end"]].startswith("zk_") and secret["end"] - secret["start"] == 35


def test_automaton_merges_states_that_are_alike():
    rng = random.Random(5)
    automaton = infer_automaton(["id" + "".join(rng.choices(HEX, k=20)) for _ in range(500)])
    assert len(automaton.visits) < 60
    near, far = "id" + "".join(rng.choices(HEX, k=20)), "xy" + "".join(rng.choices(HEX, k=20))
    assert automaton.bits(near) < 22 * 4.6 < automaton.bits(far)
