"""Removes lines that many documents share, such as navigation, banners and disclaimers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hardwood.session import fresh_workspace

WHITE_SPACE = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """What counts as the same line: ASCII white space stripped at both ends, A-Z in lower case."""
    line = F.btrim(line, F.lit(WHITE_SPACE))
    plain = F.octet_length(line) == F.char_length(line)
    return F.when(plain, F.lower(line)).otherwise(F.translate(line, _UPPER, _UPPER.lower()))


def drop_shared_lines(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drops each line found in ``min_documents`` or more documents, except in the document with the largest id.

    Lines whose key has fewer than ``min_chars`` characters always stay.  The
    result has the input's columns with the text rebuilt from the kept lines in
    their order, plus ``n_lines`` (before dropping) and ``n_dropped``, which
    replace input columns of these names.

    A null text counts as one empty line and becomes an empty text.  Every row
    counts as a document of its own, also when ids repeat; all rows that tie for
    the largest id keep the line.  Rows with a null id count, but keep their
    lines.  Keys are compared by their 64-bit hash.

    Only narrow rows (hash, id, position) meet by line.  A line that a large
    share of the documents holds is counted on each map task first, and the
    texts themselves move once, by document.  The shared lines are stored first, as
    Spark can only split a common line over tasks in a join of stored or moved rows.
    """
    rest = [c for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.struct(*rest).alias("row"),
        F.col(id_col).alias("id"),
        F.xxhash64(text).alias("version"),
        F.split(text, "\n", -1).alias("lines"),
    )

    def hashes(lines: Column) -> Column:
        return F.transform(
            lines, lambda x: F.when(F.char_length(line_key(x)) >= min_chars, F.xxhash64(line_key(x)))
        )

    held = rows.select("id", F.explode(F.array_distinct(hashes(F.col("lines")))).alias("line"))
    shared = (
        held.where(F.col("line").isNotNull())
        .groupBy("line")
        .agg(F.count("*").alias("holders"), F.max("id").alias("last_id"))
        .where(F.col("holders") >= min_documents)
        .select("line", "last_id")
    )
    path = f"{fresh_workspace(docs.sparkSession, 'lines')}/shared"
    shared.write.parquet(path)
    shared = docs.sparkSession.read.parquet(path)
    places = rows.select("id", "version", F.posexplode(hashes(F.col("lines"))).alias("position", "line"))
    dropped = (
        places.where(F.col("line").isNotNull() & F.col("id").isNotNull())
        .join(shared, "line")
        .where(F.col("id") < F.col("last_id"))
        .groupBy(F.col("id").alias("in_id"), F.col("version").alias("in_version"))
        .agg(F.collect_set("position").alias("positions"))
    )
    every = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.array_except(every, F.coalesce("positions", F.array().cast("array<int>")))
    return (
        rows.join(dropped, (F.col("id") == F.col("in_id")) & (F.col("version") == F.col("in_version")), "left")
        .withColumn("text", F.array_join(F.transform(kept, lambda i: F.col("lines")[i]), "\n"))
        .select(
            *[
                F.col("text").alias(c) if c == text_col else F.col("row").getField(c).alias(c)
                for c in docs.columns
                if c in rest or c == text_col
            ],
            F.size("lines").cast("long").alias("n_lines"),
            F.coalesce(F.size("positions"), F.lit(0)).cast("long").alias("n_dropped"),
        )
    )


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, dropped lines and the digest of the remaining text of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
