"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end.

Cuts lie between units (a word with the white space before it). Where a given unit ends
is found without splitting each text: a rolling hash cuts texts into chunks at points
that depend on their content, so passages that documents share give equal chunks. What a
chunk holds is counted once and remembered under its whole content; adding the counts of
a text's chunks leads to the one chunk that holds a cut.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
INFILL_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80
SEED = 42
SPACE = re.compile(rb"[\x20\x09-\x0d]")
WORD = re.compile(rb"[^\x20\x09-\x0d]+")
REMEMBERED_BYTES = 64 << 20
CHUNK_BITS = 9  # a chunk has 2 ** 9 bytes on average
GEAR = np.random.default_rng(9).integers(0, 1 << 32, 256, np.uint32)


def chunk_ends(data: bytes) -> list[int]:
    """Where chunks end: after bytes whose 32 last bytes hash to a small number."""
    if len(data) < 1 << CHUNK_BITS:
        return [len(data)]
    h = GEAR[np.frombuffer(data, np.uint8)]
    for step in (1, 2, 4, 8, 16):  # each step doubles the bytes that a hash covers
        h[step:] += h[:-step] << np.uint32(step)
    ends = (np.flatnonzero(h >> np.uint32(32 - CHUNK_BITS) == 0) + 1).tolist()
    return ends if ends and ends[-1] == len(data) else [*ends, len(data)]


class UnitCounter:
    """Counts units and finds their ends, chunk by chunk."""

    def __init__(self, remembered_bytes: int = REMEMBERED_BYTES):
        self.limit, self.held = remembered_bytes, 0
        self.known: dict[bytes, tuple[int, bool, bool]] = {}

    def summary(self, chunk: bytes) -> tuple[int, bool, bool]:
        """Words in the chunk, and whether its first and last byte belong to one."""
        found = self.known.get(chunk)
        if found is None:
            if self.held > self.limit:
                self.known, self.held = {}, 0
            found = (len(WORD.findall(chunk)), not SPACE.match(chunk),
                     not SPACE.match(chunk, len(chunk) - 1))
            self.known[chunk] = found
            self.held += len(chunk)
        return found

    def measure(self, data: bytes) -> "Units":
        ends = chunk_ends(data) if data else []
        starts = [0, *ends[:-1]] if ends else []
        found = [self.summary(data[a:b]) for a, b in zip(starts, ends)]
        return Units(data, starts, found)


class Units:
    """The units of one text, by the summaries of its chunks."""

    def __init__(self, data: bytes, starts: list[int], found: list[tuple[int, bool, bool]]):
        self.data, self.starts = data, starts
        # A word that runs on from the chunk before begins there.
        self.continued = [False, *(a[2] and b[1] for a, b in zip(found, found[1:]))]
        self.words = list(accumulate(n - c for (n, _, _), c in zip(found, self.continued)))
        self.count = (self.words[-1] + (not found[-1][2])) if found else 0

    def end(self, unit: int) -> int:
        """The byte after the ``unit``-th unit, counted from 1."""
        if unit <= 0:
            return 0
        if unit > self.words[-1]:
            return len(self.data)
        chunk = bisect_left(self.words, unit)
        before = self.words[chunk - 1] if chunk else 0
        words = WORD.finditer(self.data, self.starts[chunk])
        for _ in range(unit - before + self.continued[chunk]):
            word = next(words)
        return word.end()


def cut(doc_id: object, text: str, counter: UnitCounter, seed: int = SEED,
        infill_percent: int = INFILL_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT
        ) -> tuple[int, str, int | None, int | None, str]:
    """(units, form, characters of prefix and middle, output) of one text."""
    data = text.encode()
    units = counter.measure(data)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or h3 % 100 >= infill_percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return units.count, "plain", None, None, text
    first, last = sorted(units.end(h % (units.count + 1)) for h in (h1, h2))
    prefix, middle, suffix = (part.decode() for part in
                              (data[:first], data[first:last], data[last:]))
    if h4 % 100 < suffix_first_percent:
        form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return units.count, form, len(prefix), len(middle), output


def fill_in_middle(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   seed: int = SEED, infill_percent: int = INFILL_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """(id, n, form, prefix_chars, middle_chars, output) for every row of ``df``.

    ``infill_percent`` of the documents are cut at two places, both drawn from a hash of
    the id; ``output`` then has the parts behind their marks, as prefix, suffix, middle
    (``psm``) or, for ``suffix_first_percent`` of them, suffix, prefix, middle (``spm``).
    Others stay ``plain``, as do empty texts and those that hold a mark. NULL is an empty
    text, and a NULL id draws like an empty one. Rows with equal ids and texts get equal
    results; other columns are ignored.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                     F.col(id_col).cast("string").alias("seed"))
    kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = UnitCounter()
        for batch in batches:
            for at in range(0, len(batch), 1000):  # outputs are as long as their texts
                b = batch.slice(at, 1000)
                found = [cut(i, text.as_py() or "", counter, seed, infill_percent,
                             suffix_first_percent)
                         for i, text in zip(b.column(2).to_pylist(), b.column(1))]
                yield pa.RecordBatch.from_arrays(
                    [b.column(0), *(pa.array(c, k) for c, k in zip(zip(*found), kinds))],
                    ["id", "n", "form", "prefix_chars", "middle_chars", "output"])
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n bigint, form string, prefix_chars bigint, "
                                "middle_chars bigint, output string").withColumnRenamed("id", id_col)


def restored_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` turned into ``output``."""
    middle = F.substring_index(output, MIDDLE, -1)
    front = F.substring_index(output, MIDDLE, 1)
    rest = lambda mark: F.substr(front, F.lit(len(mark) + 1))
    psm = F.concat(F.substring_index(rest(PREFIX), SUFFIX, 1), middle,
                   F.substring_index(front, SUFFIX, -1))
    spm = F.concat(F.substring_index(front, PREFIX, -1), middle,
                   F.substring_index(rest(SUFFIX), PREFIX, 1))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
