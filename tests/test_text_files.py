"""Text files and archives written by many tasks."""

import os
import zipfile
import zlib

from pyspark.sql import functions as F

from carelake.sinks.text_files import first_line, joined_crc, pack_archives, write_line_files, write_parts


def lines_of(spark, n):
    return spark.range(n, numPartitions=4).select(F.format_string("%d.csv", F.col("id") % 3).alias("_file"), F.concat(F.lit("São €;"), F.col("id").cast("string")).alias("value"))


def test_crc_of_joined_texts():
    for first, second in ((b"", b"b"), (b"a", b""), (b"one", b"another" * 1000)):
        assert joined_crc(zlib.crc32(first), zlib.crc32(second), len(second)) == zlib.crc32(first + second)


def test_lines_are_written_where_they_are_without_sorting_or_moving_them(spark, tmp_path):
    status, group = spark.sparkContext.statusTracker(), f"parts-{tmp_path.name}"
    spark.sparkContext.setJobGroup(group, group)
    parts = write_parts(lines_of(spark, 1000), f"{tmp_path}/parts", "windows-1252", "_file")
    stages = [s for job in status.getJobIdsForGroup(group) for s in status.getJobInfo(job).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(stages) == 1
    assert {key: len(written) for key, written in parts.items()} == {("0.csv",): 4, ("1.csv",): 4, ("2.csv",): 4}


def test_files_hold_their_lines_in_the_order_of_the_tasks(spark, tmp_path):
    files = write_line_files(lines_of(spark, 1000), f"{tmp_path}/files", "name;id", "windows-1252")
    assert files == [f"{tmp_path}/files/{n}.csv" for n in range(3)]
    for n, path in enumerate(files):
        with open(path, encoding="cp1252") as file:
            assert file.read().splitlines() == ["name;id", *(f"São €;{i}" for i in range(n, 1000, 3))]


def test_archives_take_over_the_deflated_parts_as_they_are(spark, tmp_path):
    parts = write_parts(lines_of(spark, 30000), f"{tmp_path}/parts", "windows-1252", "_file", deflated=True)
    entries = [(name, first_line("name;id", "windows-1252"), written) for (name,), written in sorted(parts.items())]
    (path,) = pack_archives(spark, {f"{tmp_path}/all.zip": [*entries, ("readme.txt", b"text", [])]})
    with zipfile.ZipFile(path) as archive:
        assert archive.testzip() is None
        assert archive.namelist() == ["0.csv", "1.csv", "2.csv", "readme.txt"]
        assert archive.read("1.csv").decode("cp1252").splitlines() == ["name;id", *(f"São €;{i}" for i in range(1, 30000, 3))]
        assert archive.read("readme.txt") == b"text"
        stored = sum(os.path.getsize(p.path) for written in parts.values() for p in written)
        assert stored < sum(i.compress_size for i in archive.infolist()) < stored + 500
