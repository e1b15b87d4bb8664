import base64
import hashlib

import pytest

from answerable.llm import archives
from answerable.llm.archives import MAGIC, archived_pages


@pytest.mark.parametrize("split_bytes, small_rows", [("128m", archives.SMALL_ROWS), ("700", archives.SMALL_ROWS), ("128m", 0), ("700", 0)])
def test_pages_come_back_whole(spark, tmp_path, monkeypatch, split_bytes, small_rows):
    monkeypatch.setattr(archives, "SMALL_ROWS", small_rows)
    # Made-up pages; some hold the opening line of a record, or a whole record.
    inner = f"{MAGIC}WARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    html = ["", None, "<p>é</p>", inner, f"a{MAGIC}b{MAGIC}", "x" * 3000, "", "<p>é</p>", inner * 4, "\r\n\r\n", "WARC/1.1\r"] + [f"page {i}" for i in range(40)]
    rows = [(i, f"http://a.example/{i} x", h) for i, h in enumerate(html)] + [(None, None, "<p>é</p>"), (None, "u", "alone")]
    spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2).write.parquet(f"{tmp_path}/pages.parquet")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    if not small_rows:
        # Record places are shuffled too, as those of large archives are.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = archived_pages(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    expected = []
    for number, _, text in rows:
        payload = (text or "").encode()
        first = min((n for n, _, t in rows if (t or "") == (text or "") and n is not None), default=None)
        again = first is not None and first != number
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((number, len(payload), digest, "revisit" if again else "response", first if again else None))
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
