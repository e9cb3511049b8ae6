"""Lines by byte offset: the same rows wherever a file is cut."""

import re

import pytest

from tallyframe.sources.text import read_lines_with_offsets

# Made up for the test: all terminators, characters of one to four bytes, and empty lines.
TEXT = "é y\r\nz\n\n\rab\r\r\n 日本 \r\n😀\rlast\r\n"


def plain(text):
    out, at = [], 0
    for m in re.finditer(r"([^\r\n]*)(\r\n|\r|\n|\Z)", text):
        if m[0]:
            out.append((at, m[1]))
            at += len(m[0].encode())
    return out


@pytest.mark.parametrize("end", ["", "no end", "\r"])
def test_rows_do_not_depend_on_the_splits(spark, tmp_path, end):
    text = TEXT + end
    (tmp_path / "a.txt").write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in range(1, len(text.encode()) + 1):
            spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
            rows = read_lines_with_offsets(spark, str(tmp_path))
            assert sorted((r["byte_offset"], r["line"]) for r in rows.collect()) == plain(text), size
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_several_files_and_an_empty_one(spark, tmp_path):
    for name, text in {"a": "x\ny", "b": "", "c": "\n"}.items():
        (tmp_path / name).write_text(text)
    rows = read_lines_with_offsets(spark, str(tmp_path)).collect()
    assert sorted((r["file_path"][-1], r["byte_offset"], r["line"]) for r in rows) == [("a", 0, "x"), ("a", 2, "y"), ("c", 0, "")]
