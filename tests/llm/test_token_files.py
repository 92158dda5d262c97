"""Document lengths in token files that the test writes."""

import os

import numpy as np

from hustings.llm import token_files


def test_lengths_across_blocks(spark, scratch):
    rng = np.random.default_rng(1)
    expected = []
    for name, lengths, closed in [("a", rng.integers(0, 30, 50), True), ("b", [3, 0, 0, 100], False), ("c", [], True), ("d", [0], True)]:
        ids = [t for n in lengths for t in [*rng.integers(1, 99, n), 0]]
        np.array(ids if closed else ids[:-1], "<u2").tofile(os.path.join(scratch, f"{name}.tokens"))
        starts = np.cumsum([0, *[n + 1 for n in lengths]])
        expected += [(name, k, int(starts[k]), int(n)) for k, n in enumerate(lengths)]
    for block in (7, 1 << 20):
        found = token_files.document_lengths(spark, scratch, end=0, block_tokens=block).collect()
        assert sorted((os.path.basename(r.file)[0], *r[1:]) for r in found) == expected
