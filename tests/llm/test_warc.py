import base64
import gzip
import hashlib
import os

import pytest

from tillcast.llm import warc


def written(spark, tmp_path, rows, name="a", **settings):
    pages = spark.createDataFrame([(i, u, h, 1) for i, u, h in rows], "page_id long, url string, html string, kind int").repartition(3)
    warc.write_archive(pages, f"{tmp_path}/{name}", **settings)
    return f"{tmp_path}/{name}"


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip(spark, tmp_path):
    rows = [(k, f"http://x.example/{k}%0A\r\n", f"<p>é{k % 9}</p>\r\n\r\n" * (k % 9)) for k in range(60)] + [(70, None, None), (71, "", "")]
    folder = written(spark, tmp_path, rows, shard_bytes=400, file_bytes=300)
    got = {int(r.page_id): r for r in warc.read_archive(spark, folder).collect()}
    assert len(got) == len(rows) and len([f for f in os.listdir(folder) if f.endswith(".gz")]) > 3
    for key, url, html in rows:
        first = min(i for i, _, h in rows if (h or "") == (html or ""))
        r = got[key]
        assert (r.url, r.payload_bytes, r.payload_digest) == (url or "", len((html or "").encode()), digest(html))
        if key == first:
            assert (r.record_type, r.refers_to, bytes(r.payload).decode()) == ("response", None, html or "")
        else:
            assert (r.record_type, int(r.refers_to), r.payload) == ("revisit", first, b"")


def test_files_depend_on_rows_alone(spark, tmp_path):
    rows = [(k, "u", "text" * k) for k in range(50)]
    folders = [written(spark, tmp_path, rows, "b", shard_bytes=999), written(spark, tmp_path, rows[::-1], "c", shard_bytes=999)]
    names = [sorted(f for f in os.listdir(x) if not f.startswith(".")) for x in folders]
    assert names[0] == names[1]
    assert all(open(f"{folders[0]}/{f}", "rb").read() == open(f"{folders[1]}/{f}", "rb").read() for f in names[0])
    assert gzip.open(f"{folders[0]}/{names[0][-1]}").read().startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")


def test_repeated_rows_small_payloads_and_missing_ids(spark, tmp_path):
    rows = [(1, "u", "same"), (1, "u", "same"), (1, "u", "other"), (None, "u", "alone"), (2, "u", "same"), (3, "u", "ab"), (4, "u", "ab")]
    got = warc.read_archive(spark, written(spark, tmp_path, rows, least_revisit_bytes=3)).collect()
    assert sorted((r.page_id or "", r.record_type, r.refers_to or "") for r in got) == sorted(
        [("1", "response", ""), ("1", "revisit", "1"), ("1", "response", ""), ("", "response", ""), ("2", "revisit", "1"), ("3", "response", ""), ("4", "response", "")])


def test_record_over_16_mib_ends_in_zero():
    block = bytes(17 << 20)
    record = warc.member([("WARC-Type", "warcinfo")], block, 1)
    assert record[-1] == 0 and block in gzip.decompress(record)


def test_archive_without_manifest_and_empty_table(spark, tmp_path):
    folder = written(spark, tmp_path, [])
    assert os.path.exists(f"{folder}/manifest.json") and warc.read_archive(spark, folder).count() == 0
    with pytest.raises(Exception):
        warc.read_archive(spark, f"{tmp_path}/none")
