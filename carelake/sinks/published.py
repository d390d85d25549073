"""Files that readers find at fixed places, replaced together.

The new files are first copied beside the old ones. Then one small file that names
them replaces the last such file: from then on the new set counts, and each file is
moved to its place in one step. A run that fails before has changed nothing. One that
stops between two moves is completed by the next, which starts with what the small
file names.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

from carelake.sinks.hadoop_fs import FileSystem
from carelake.sources.files import join_files

LATEST = ".publication"


def publish_together(spark: SparkSession, finished: Mapping[str, str], folder: str) -> None:
    """Put a copy of every finished file at `folder`/name, all or none."""
    complete_publication(spark, folder)
    fs = FileSystem(spark, folder)
    waiting = f"{folder}/.waiting-{uuid.uuid4().hex[:12]}"
    for name, path in finished.items():
        join_files(spark, [path], f"{waiting}/{name}")
    fs.write_bytes(f"{waiting}/{LATEST}", json.dumps({"waiting": waiting, "names": list(finished)}).encode())
    fs.replace(f"{waiting}/{LATEST}", f"{folder}/{LATEST}")
    complete_publication(spark, folder)
    fs.delete(waiting)


def complete_publication(spark: SparkSession, folder: str) -> None:
    """Move the files of the latest set that still wait to their places."""
    fs = FileSystem(spark, folder)
    if not fs.exists(f"{folder}/{LATEST}"):
        return
    latest = json.loads(fs.read_text(f"{folder}/{LATEST}"))
    for name in latest["names"]:
        if fs.exists(f"{latest['waiting']}/{name}"):
            fs.replace(f"{latest['waiting']}/{name}", f"{folder}/{name}")
