import random

import pyarrow as pa

from vitrine.llm import hashing


def test_hashes_do_not_depend_on_how_much_is_summed_at_a_time(monkeypatch):
    rng = random.Random(6)
    texts = [None, "", " ", "one", "x" * 50, " a  B\tc ", *("".join(rng.choice("aAbé \n") for _ in range(300)) for _ in range(9))]
    ends = hashing.separators(keep_marks=True)
    whole = [list(part) for part in hashing.word_hashes(pa.array(texts), ends)]
    assert len(whole[0]) == sum(len((t or "").split()) for t in texts)
    for size in (1, 7, 64):
        monkeypatch.setattr(hashing, "_BYTES_AT_ONCE", size)
        assert [list(part) for part in hashing.word_hashes(pa.array(texts), ends)] == whole
