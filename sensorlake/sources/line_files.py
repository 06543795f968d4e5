"""Writing very many small text files: each task creates its own, and moves them into place in parallel.

Spark's file writers leave the last move of every file to one process, and on a local disk
they start a process for each file to set its permissions.  With a few dozen lines a file that takes far
longer than writing the lines, so these files go through the Arrow file-system layer, which
reaches local, HDFS and object-store paths alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.sources.files import arrow_uri


def write_line_files(lines: DataFrame, folder: str, lines_per_file: int) -> DataFrame:
    """Write the texts of the only column, one a line, as ``*.json`` files of at most ``lines_per_file`` lines.

    Every task attempt fills a new folder inside ``folder``; the result has the ``folder`` and number of
    ``files`` of each task that had lines, so what a failed attempt left is never taken for output.
    The result is lazy: the files are written when it is evaluated.
    """
    target = arrow_uri(lines.sparkSession, folder)

    def write(batches):
        # Self-contained so executors need only pyarrow, not this package.
        import itertools
        import uuid

        import pyarrow as pa
        from pyarrow import fs as pafs

        fs, base = pafs.FileSystem.from_uri(target)
        attempt = uuid.uuid4().hex
        rest = (line for batch in batches for line in batch.column(0).to_pylist())
        files = 0
        while chunk := list(itertools.islice(rest, lines_per_file)):
            if files == 0:
                fs.create_dir(f"{base}/{attempt}", recursive=True)
            with fs.open_output_stream(f"{base}/{attempt}/part-{attempt}-{files:06d}.json") as out:
                out.write(("\n".join(chunk) + "\n").encode("utf-8"))
            files += 1
        if files:
            yield pa.RecordBatch.from_pydict(
                {"folder": pa.array([f"{target}/{attempt}"], pa.string()), "files": pa.array([files], pa.int64())})

    return lines.mapInArrow(write, "folder string, files long")


def move_line_files(spark: SparkSession, folders: list[str], path: str) -> None:
    """Replace what ``path`` holds by the files of ``folders``, a folder a task.

    The moves run inside a Spark write that has no rows of its own: it clears earlier output
    first and adds the ``_SUCCESS`` marker after the last move.  A repeated task moves what is left.
    """
    target = arrow_uri(spark, path)

    def move(batches):
        from pyarrow import fs as pafs

        fs, base = pafs.FileSystem.from_uri(target)
        for folder in (name for batch in batches for name in batch.column(0).to_pylist()):
            for file in fs.get_file_info(pafs.FileSelector(pafs.FileSystem.from_uri(folder)[1])):
                fs.move(file.path, f"{base}/{file.base_name}")
        yield from ()

    # Partitioned, as a plain write of no rows would add an empty file.
    (spark.createDataFrame([(f,) for f in folders], "folder string").repartition(max(1, len(folders)))
     .mapInArrow(move, "line string, part string").write.mode("overwrite").partitionBy("part").text(path))
