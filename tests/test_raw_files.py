"""Raw log files in a folder: whole-file scans and a stream of new files.

File names and contents are made up for the tests.
"""

import os

from logscope.config import STANDARD
from logscope.operators.stats import log_stats
from logscope.sources.raw_files import scan_whole_files, stream_new_files
from logscope.streaming.log_stream import LogObjectStream, Outputs
from oracle import multiset

FILES = {
    "logs/shop.2026-05-04.1200.w0.log":
        "12:00:01.000 [t] WARN a.B - disk low\r\n12:00:02.000 [t] ERROR a.B - disk full\r\n",
    "logs/café menu+x.2026-05-04.1200.w1.log": "12:00:03.000 [t] INFO a.B - 注文\n\n",
    "logs/nested/shop.2026-05-04.log": "12:00:04.000 [t] WARN a.B - x\n",
    "logs/pct%41.2026-05-04.log": "12:00:05.000 [t] WARN a.B - y",
    "logs/nested/other name.txt": "12:00:06.000 [t] INFO a.B - z",
}


def write_files(root, names):
    for name in names:
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(FILES[name])


def test_whole_file_scan_names_files_by_key(spark, scratch):
    root = os.path.join(scratch, "store")
    write_files(root, FILES)
    with open(os.path.join(root, "logs", "empty é.log"), "w"):
        pass
    rows = {r.object_key: r for r in scan_whole_files(spark, root).collect()}
    empty = rows.pop("logs/empty é.log")
    assert (empty.content, empty.size_bytes) == ("", 0) and empty.landed_at is not None
    assert set(rows) == set(FILES)
    for key, content in FILES.items():
        assert rows[key].content == content
        assert rows[key].size_bytes == len(content.encode("utf-8"))


def test_stream_of_new_files_counts_like_a_scan(spark, scratch):
    root = os.path.join(scratch, "store")
    names = list(FILES)
    write_files(root, names[:2])
    stream = LogObjectStream(spark, os.path.join(scratch, "work"), Outputs(files=True, stats=STANDARD))
    stream.run_source(stream_new_files(spark, root))
    write_files(root, names[2:])
    stream.run_source(stream_new_files(spark, root))
    scanned = scan_whole_files(spark, root)
    assert multiset(stream.files().select("object_key", "content").collect()) == \
        multiset(scanned.select("object_key", "content").collect())
    # The nested key names application "nested" and no day, so its line is a bad_key line.
    assert log_stats(scanned).where("app = 'shop'").first().numLogs == 2
