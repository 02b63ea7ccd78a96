"""Line numbers of raw files equal those of a plain read, however the files are split."""

import datetime as dt
import random

import pytest

from ledgerflow.sources.text_lines import dated_file_lines, text_lines, with_line_numbers


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


@pytest.mark.parametrize("split", ["64", "1000", "134217728"])
def test_numbers_do_not_depend_on_splits(spark, tmp_path, split):
    draw = random.Random(42)
    alphabet = ["a", "é ", "\r", "{}", "\t", " ", "\x0b", "\\n", "x" * 90]  # made-up lines; only a line feed ends one
    want = []
    for name in ("a.txt", "b/a.txt", "b/empty.txt", "b/blank.txt", "b/open.txt"):
        lines = ["".join(draw.choices(alphabet, k=draw.randrange(6))) for _ in range(300)]
        lines = {"b/empty.txt": [], "b/blank.txt": ["", "", ""]}.get(name, lines)
        write(tmp_path / name, "\n".join(lines) + "\n" * (bool(lines) and name != "b/open.txt"))
        if name == "b/open.txt" and lines[-1] == "":
            lines = lines[:-1]
        want += [(name, i, line) for i, line in enumerate(lines, 1)]
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    old = [spark.conf.get(k) for k in keys]
    for k in keys:
        spark.conf.set(k, split)
    try:
        lines = text_lines(spark.read, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 100 or split != "64"
        found = with_line_numbers(lines).collect()
    finally:
        for k, v in zip(keys, old):
            spark.conf.set(k, v)
    assert sorted((r.file_path.split(tmp_path.name + "/")[1], r.line_no, r.line) for r in found) == sorted(want)


def test_day_files(spark, tmp_path):
    write(tmp_path / "landed_date=2025-03-04" / "part.txt", "one\n\n two \n")
    write(tmp_path / "landed_date=2025-03-05" / "part.txt", "three")
    day = dt.date(2025, 3, 4)
    assert sorted(map(tuple, dated_file_lines(spark, str(tmp_path)).collect())) == [
        (day, 1, "one"), (day, 2, ""), (day, 3, " two "), (dt.date(2025, 3, 5), 1, "three")]
