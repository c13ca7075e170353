"""Filters rows by a list of ids without moving the rows that are clearly not listed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter: 1 MB, whatever the number of ids.
FILTER_BITS = 1 << 23

#: Bits in one row of Spark's bitmap functions, which count from 1.
ROW_BITS = 1 << 15


def _slot(ids: Column) -> Column:
    return F.pmod(F.xxhash64(ids), F.lit(FILTER_BITS)) + 1


def mark_listed(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """``rows`` as the struct ``row`` with ``maybe``, which is false only for ids that are certainly not listed.

    ``ids`` has one column.  The filter has a fixed size, so it is broadcast.  With
    very many ids it lets every row pass, and the exact join that follows does all
    of the work.
    """
    slot = _slot(F.col(ids.columns[0]))
    maps = ids.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    found = maps.collect()  # FILTER_BITS / ROW_BITS rows at most
    longs = [np.frombuffer(bytes(r["bits"]), "<i8") for r in found]
    table = pa.table(
        {"part": pa.array([r["part"] for r in found], pa.int64()), "bits": pa.array(longs, pa.list_(pa.int64()))}
    )
    known = rows.sparkSession.createDataFrame(table)
    place = F.bitmap_bit_position(F.col("slot"))
    listed = F.getbit(F.get("bits", F.shiftright(place, 6).cast("int")), place.bitwiseAND(63).cast("int")) == 1
    return (
        rows.select(F.struct(*rows.columns).alias("row"), _slot(F.col(id_col)).alias("slot"))
        .join(F.broadcast(known), F.bitmap_bucket_number(F.col("slot")) == F.col("part"), "left")
        .select("row", F.coalesce(listed, F.lit(False)).alias("maybe"))
    )


def drop_ids(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Rows whose id is not listed, which includes null ids."""
    listed = ids.select(F.col(ids.columns[0]).alias(id_col))
    marked = mark_listed(rows, ids, id_col)
    left = marked.where("maybe").select("row.*").join(listed, id_col, "left_anti").select(*rows.columns)
    return marked.where("not maybe").select("row.*").union(left)
