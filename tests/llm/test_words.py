"""Word splitting and the slices that texts are worked on in."""

import re

import pyarrow as pa

from plantledger.llm.words import slices


def _held_mb() -> int:
    with open("/proc/self/status") as status:
        return int(re.search(r"RssAnon:\s+(\d+)", status.read())[1]) >> 10


def test_slices_give_freed_memory_back():
    batch = pa.RecordBatch.from_pydict({"text": ["some words", None, "more"]})
    list(slices(batch, "text"))
    before = _held_mb()
    texts = [pa.array(["x" * 1000] * 1000) for _ in range(200)]
    assert _held_mb() > before + 150
    del texts
    assert [part.num_rows for part in slices(batch, "text", 12)] == [2, 1]
    assert _held_mb() < before + 50
