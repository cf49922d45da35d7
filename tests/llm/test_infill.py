"""Fill-in-the-middle examples against splitting each text into all its units."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from clickmart.llm import infill

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plainly(doc_id, text):
    """(units, form, characters of prefix and middle, output) by the list of all units."""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    units = UNIT.findall(text)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_examples_and_texts_rebuilt(spark):
    rng = np.random.default_rng(7)
    shared = "".join(rng.choice(list("abc \né漢\t"), 9000))
    texts = [None, "", " ", "a", " a ", "<", "S>", "a <M> b", "x" * 9000, " " * 9000]
    texts += ["".join(rng.choice(list("ab<PSM> \n\té漢 "), rng.integers(0, 90))) for _ in range(300)]
    texts += [shared[int(a):int(b)] for a, b in np.sort(rng.integers(0, 9000, (80, 2)))]
    rows = [(i, t, "other", 5) for i, t in enumerate(texts)] + [(None, "a b c", "", 1)] * 2
    df = spark.createDataFrame(rows, "doc_id bigint, text string, form string, n int")
    found = infill.fill_in_middle(df)
    assert found.limit(0).columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    got = found.withColumn("text", infill.restored_text(F.col("output"), F.col("form"))).collect()
    order = lambda r: str(r)
    assert sorted((tuple(r) for r in got), key=order) == sorted(
        ((i, *plainly(i, t or ""), t or "") for i, t, *_ in rows), key=order)
    assert infill.fill_in_middle(df.limit(0)).count() == 0


def test_chunks_depend_on_their_surroundings_only():
    rng = np.random.default_rng(8)
    passage, before = rng.bytes(20_000), rng.bytes(777)
    ends, moved = set(infill.chunk_ends(passage)), set(infill.chunk_ends(before + passage))
    assert {e + 777 for e in ends if e > 32} <= moved and len(ends) > 20


def test_remembered_chunks_stay_within_their_bound():
    counter = infill.UnitCounter(remembered_bytes=10_000)
    for seed in range(40):
        data = bytes(np.random.default_rng(seed).choice(list(b"ab c"), 2000).astype(np.uint8))
        assert counter.measure(data).count == len(UNIT.findall(data.decode()))
        assert sum(map(len, counter.known)) < 20_000
