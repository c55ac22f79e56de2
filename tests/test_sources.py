"""Reading raw landed text files into the line table."""

from arledger.sources.lines import read_landed_text


def _expected(files):
    rows = []
    for path, text in files.items():
        for no, line in enumerate(text.split("\n")[:-1], start=1):
            rows.append((path, no, line))
    return sorted(rows)


def test_landed_text_numbers_lines_across_splits(spark, tmp_path):
    # Made-up customer and payment lines, with blank lines, padding and a ragged line.
    big = "".join(f"{i};0;0;{i:08d};Cliente {i}\n" if i % 7 else "\n" for i in range(1, 301))
    files = {
        tmp_path / "a_clientes.txt": big,
        tmp_path / "b_pagamentos.txt": "1;01012015;0;10.5;t\n  2;1022015;0;3;f  \n\n3;x\n",
        tmp_path / "c_one_line.txt": "9;01012015;0;1;t\n",
    }
    for path, text in files.items():
        path.write_text(text, encoding="utf-8")
    # Small splits, so the large file is read by several tasks.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        lines = read_landed_text(spark, str(tmp_path))
        got = lines.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r["file_name"].split("/")[-1], r["line_no"], r["line"]) for r in got) == [
        (path.name, no, line) for path, no, line in _expected(files)
    ]
    assert len({r["line_id"] for r in got}) == len(got)
    # Ids grow with the line number inside each file.
    for path in files:
        ids = [r["line_id"] for r in sorted((r for r in got if r["file_name"].endswith(path.name)), key=lambda r: r["line_no"])]
        assert ids == sorted(ids)


def test_landed_text_splits_really_happen(spark, tmp_path):
    path = tmp_path / "many.txt"
    path.write_text("".join(f"{i};x\n" for i in range(2000)), encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        raw = spark.read.text(str(path)).select("_metadata.file_block_start").distinct().count()
        numbered = read_landed_text(spark, str(path)).select("line_no", "line").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert raw > 5
    assert sorted((r["line_no"], r["line"]) for r in numbered) == [(i + 1, f"{i};x") for i in range(2000)]
