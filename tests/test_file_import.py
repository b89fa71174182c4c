"""Importing graph text files, on files written by the tests."""

import pytest

from trellis.plans.files import import_graph_files


def write(folder, **files):
    paths = []
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
        paths.append(str(folder / name))
    return paths


def test_imports_every_layout_and_keeps_malformed_lines_apart(spark, tmp_path):
    paths = write(tmp_path, friends="1 2,3,2,1\n\n4\n5 x\r\n6  7\r8 1,\n", matrix="0,1,1.0\n1,1, 1\n0,0,0\n",
                  edges="1 2 -3 4\n\n 1\t2  5 6 \n1 2 3\n1 2 3 99999999999999999999\n")
    out = str(tmp_path / "out")
    assert sorted(map(tuple, import_graph_files(spark, *paths, output=out).collect()), key=str) == sorted([
        ("friends", 0, 1, 2, None, None), ("friends", 0, 1, 3, None, None), ("friends", 0, 1, 1, None, None),
        ("friends", 4, 6, 7, None, None), ("matrix", 0, 0, 1, None, None), ("matrix", 1, 1, 0, None, None),
        ("matrix", 1, 1, 1, None, None), ("edges", 0, 1, 2, -3, 4), ("edges", 2, 1, 2, 5, 6)], key=str)
    assert sorted(map(tuple, spark.read.parquet(f"{out}/quarantine").collect())) == [
        ("edges", 3, "1 2 3"), ("edges", 4, "1 2 3 99999999999999999999"), ("friends", 3, "5 x"), ("friends", 5, "8 1,")]


def test_a_matrix_that_is_not_square_fails(spark, tmp_path):
    paths = write(tmp_path, friends="1 2\n", matrix="0,1\n1,0\n0,0\n", edges="1 2 3 4\n")
    with pytest.raises(Exception, match="not square"):
        import_graph_files(spark, *paths, output=str(tmp_path / "out"))
