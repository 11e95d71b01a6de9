import base64
import hashlib
import os

import pytest

from vitrine.llm import jobs
from vitrine.llm.warc import read_archives, write_archives

ROWS = [
    (5, "http://a.example/ x", "<p>same\r\n\r\n</p>", 1),
    (7, None, "<p>same\r\n\r\n</p>", 1),
    (7, None, "<p>same\r\n\r\n</p>", 1),
    (-3, "http://b.example", None, 1),
    (2**53 + 1, "http://c.example", "", 1),
    (2**53, "http://d.example", "é" * 100_000, 1),
    (None, "http://e.example", "no key", 1),
]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 1000, "file_bytes": 1}])
def test_round_trip(corpus_spark, tmp_path, sizes):
    pages = corpus_spark.createDataFrame(ROWS, "page_id long, url string, html string, shard int")
    manifest = write_archives(pages, str(tmp_path / "out"), **sizes)
    assert manifest.agg({"records": "sum"}).first()[0] == len(ROWS)
    assert sorted(r.name for r in manifest.collect()) == sorted(
        f"archives/{name}" for name in os.listdir(tmp_path / "out/archives") if name[0] != "."
    )
    records = read_archives(corpus_spark, str(tmp_path / "out")).collect()
    refers = {5: 7, -3: 2**53 + 1}
    want = []
    for key, url, html, _ in ROWS:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        kind = "revisit" if key in refers else "response"
        payload = None if key in refers else data
        want.append((key, url and url.replace(" ", ""), kind, refers.get(key), len(data), digest, payload))
    assert sorted((tuple(r)[:-1] for r in records), key=str) == sorted(want, key=str)


def test_same_rows_give_the_same_files(corpus_spark, tmp_path):
    rows = [(i, f"http://a.example/{i}", f"page {i % 50} " * 20) for i in range(300)]
    files = []
    for i, order in enumerate((rows, rows[::-1])):
        pages = corpus_spark.createDataFrame(order, "page_id long, url string, html string").repartition(3 + i)
        write_archives(pages, str(tmp_path / str(i)), shard_bytes=10_000, file_bytes=3000)
        folder = tmp_path / str(i) / "archives"
        files.append({p.name: p.read_bytes() for p in folder.glob("*.gz")})
    assert len(files[0]) > 10
    assert files[0] == files[1]


def test_empty_table(corpus_spark, tmp_path):
    write_archives(corpus_spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "e"))
    assert read_archives(corpus_spark, str(tmp_path / "e")).collect() == []


def test_job_lists_every_page(corpus_spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    pages = corpus_spark.read.parquet(f"{folder}/pages.parquet").collect()
    latest = {}
    for page in pages:
        latest[page.html or ""] = max(page.page_id, latest.get(page.html or "", page.page_id))
    want = []
    for page in pages:
        data, original = (page.html or "").encode(), latest[page.html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        revisit = page.page_id != original
        kind = "revisit" if revisit else "response"
        want.append((page.page_id, len(data), digest, kind, original if revisit else None))
    assert sorted(map(tuple, jobs.archived_pages(corpus_spark, folder).collect()), key=str) == sorted(want, key=str)
