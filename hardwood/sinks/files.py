"""Writes many small Parquet files, one for each value of a column.

Spark's own writer opens a folder for each value and moves them into place one
after another once all tasks have ended.  With hundreds of thousands of values
that takes far longer than writing the rows, so here each task puts its files
into place itself.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How Spark names the folder of a value that is NULL or blank.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def arrow_folder(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the path there: a disk, HDFS, S3, Google or Azure storage."""
    uri = re.sub("^s3[an]:", "s3:", re.sub("^file:/*", "/", root))
    return fs.FileSystem.from_uri(uri)


def _runs(batch: pa.RecordBatch, keys: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Consecutive rows with equal keys."""
    if not batch.num_rows:
        return
    changed = pa.array([False] * (batch.num_rows - 1), pa.bool_())
    for key in keys:
        column = pc.fill_null(batch.column(key), "")
        changed = pc.or_(changed, pc.not_equal(column[1:], column[:-1]))
    starts = [0, *(i + 1 for i in pc.indices_nonzero(changed).to_pylist())]
    for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
        yield tuple(batch.column(key)[start].as_py() or "" for key in keys), batch.slice(start, end - start)


def _first_of_each(batch: pa.RecordBatch, keys: list[str], last: tuple | None) -> pa.RecordBatch:
    """Rows whose ``keys`` differ from the row before; ``last`` has those of the row before the batch."""
    new = pa.array([False] * (batch.num_rows - 1), pa.bool_())
    for key in keys:
        now, before = batch.column(key)[1:], batch.column(key)[:-1]
        differs = pc.or_(pc.fill_null(pc.not_equal(now, before), False), pc.xor(now.is_null(), before.is_null()))
        new = pc.or_(new, differs)
    first = tuple(batch.column(key)[0].as_py() for key in keys) != last
    return batch.filter(pa.concat_arrays([pa.array([first]), new]))


def write_group_files(rows: DataFrame, root: str, folders: list[str], name: str, once: str | None = None) -> None:
    """Writes the rows of each value of ``name`` to a file of its own under folders named by ``folders``.

    All these columns are texts; NULL and blank share a file.  A file that is there already is replaced, in one
    step and only when the new one is complete; all others stay.

    With ``once``, the rows of each value must be in one partition and have one folder.  They are then sorted where
    they are, and of rows that are equal in ``once`` a file gets the first.
    """
    keys = [*folders, name]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = arrow_folder(root)
        current, writer, part, path, made, last = None, None, "", "", set(), None
        for batch in batches:
            if once and batch.num_rows:
                end = tuple(batch.column(key)[-1].as_py() for key in (name, once))
                batch, last = _first_of_each(batch, [name, once], last), end
            for key, run in _runs(batch, keys):
                if key != current:
                    if writer:
                        writer.close()
                        files.move(part, path)
                    *values, value = key
                    folder = "/".join([base, *(f"{c}={quote(v, safe=' ') or NO_VALUE}" for c, v in zip(folders, values, strict=True))])
                    if folder not in made:
                        files.create_dir(folder)
                        made.add(folder)
                    path, part = f"{folder}/{name}-{quote(value, safe='')}.parquet", f"{folder}/.{uuid.uuid4().hex}"
                    current, writer = key, pq.ParquetWriter(part, run.drop_columns(folders).schema, filesystem=files)
                writer.write_batch(run.drop_columns(folders))
        if writer:
            writer.close()
            files.move(part, path)
        yield from ()

    if once:
        placed = rows.sortWithinPartitions(name, once)
    else:
        tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        order = [F.coalesce(key, F.lit("")) for key in keys]
        placed = rows.repartition(tasks, *order).sortWithinPartitions(*order)
    placed.mapInArrow(write, "done int").write.format("noop").mode("overwrite").save()
