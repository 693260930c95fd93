"""Files that many-step jobs leave on the executors' disks."""

import time
from pathlib import Path

from floorflow.llm.lines import repeated_lines


def test_repeated_lines_leave_no_shuffle_files(spark):
    disks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    files = lambda: {f for disk in disks for f in Path(disk.toString()).rglob("shuffle_*")}
    # Lines made up for the test; each is in two documents, with one word changed.
    lines = ["\n".join(f"word{n} and{k} then more{n} words{n} stand{k} here{n} today{k}" for k in range(5)) for n in range(20)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(lines + [x.replace("then", "after") for x in lines])], "doc_id long, text string")
    before = files()
    repeats = repeated_lines(docs)
    deadline = time.time() + 20  # files are deleted in the background
    while files() - before and time.time() < deadline:
        time.sleep(0.5)
    assert not files() - before
    assert repeats.count() > 0
