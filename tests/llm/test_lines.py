"""Lines that stand in many documents against plain counting."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa

from folio.llm.repeated_lines import _stream_common_lines, drop_common_lines

from .conftest import SCHEMA, odd_rows

BLANKS = " \t\n\v\f\r"


def key(line: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))


def without_common(rows: list[tuple], min_docs: int) -> list[tuple]:
    """Rows that are equal in id and text are one document."""
    holding = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holding[key(line)].add((i, text))
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or len(holding[key(x)]) < min_docs]
        out.append((str(i), None if text is None else "\n".join(kept), len(lines),
                    len(lines) - len(kept)))
    return sorted(out, key=str)


def test_common_lines_go_everywhere(spark, odd, nothing):
    rng = random.Random(6)
    pool = ["Menu", " menu\t", "MENU\r", "Ünï", "ünï", "", "  ", "a b", "a  b", "end.", "\x0b©"]
    rows = [(i, "\n".join(["everywhere"] * rng.randint(1, 3) + rng.choices(pool, k=rng.randint(0, 25))
                          + [f"line {rng.randrange(60)}" for _ in range(rng.randint(0, 12))]))
            for i in range(300)]
    docs = spark.createDataFrame([(*r, "a", "b", "c") for r in rows], SCHEMA)
    docs = docs.union(odd).withColumn("n_lines", docs.doc_id).repartition(7)
    found = drop_common_lines(docs, 10)
    assert found.columns == [*SCHEMA.replace(" string", "").replace(" long", "").split(", "),
                             "n_lines", "n_dropped"]
    expected = without_common(rows + [r[:2] for r in odd_rows()], 10)
    assert sorted(((str(r.doc_id), r.text, r.n_lines, r.n_dropped) for r in found.collect()),
                  key=str) == expected
    assert sum(r[3] for r in expected) > 1000
    assert drop_common_lines(nothing).count() == 0


def test_a_line_is_counted_across_ranges_and_batches():
    """Sorted rows are cut at random into ranges, and these into batches."""
    rng = random.Random(7)
    for _ in range(200):
        min_docs, size = rng.randint(1, 6), rng.randint(1, 40)
        rows = sorted({(rng.randrange(6) ** 2, rng.randrange(12), rng.randrange(3))
                       for _ in range(size)})
        found, counts = [], defaultdict(int)
        cuts = [0, *sorted(k for k in rng.sample(range(size), min(size, 4))
                           if 0 < k < len(rows) and rows[k][:2] != rows[k - 1][:2]), len(rows)]
        for a, b in zip(cuts, cuts[1:]):
            batches = [pa.RecordBatch.from_arrays(
                [pa.array(np.array(c, np.int64)) for c in zip(*rows[i:min(b, i + 3)])],
                ["line", "doc", "place"]) for i in range(a, b, 3)]
            for out in _stream_common_lines(min_docs)(batches):
                for r in out.to_pylist():
                    if r["docs"] is None:
                        found.append((r["line"], r["doc"], r["place"]))
                    else:
                        counts[r["line"]] += r["docs"]
        kept = sorted((doc, place) for line, doc, place in found
                      if line is None or counts[line] >= min_docs)
        holding = {line: {d for x, d, _ in rows if x == line} for line, _, _ in rows}
        assert kept == sorted((d, p) for x, d, p in rows if len(holding[x]) >= min_docs)
