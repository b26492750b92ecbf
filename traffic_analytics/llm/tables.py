"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traffic_analytics.session import new_workspace


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Later steps start from the files, so a lost executor costs them a re-read, not the
    work before.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def look_up(rows: DataFrame, table: DataFrame, key: str, count: str) -> DataFrame:
    """Inner join with a saved table of one row per ``key``; nulls equal each other.

    ``count`` (left out of the result) says how many rows have the key.  Keys of more than a
    hundredth of all rows, of which there are at most a hundred, are broadcast; so no task
    gets all rows of a very frequent key.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    values = table.withColumnRenamed(key, "_key")
    often = F.col(count) * 100 > total
    same = F.col(key).eqNullSafe(F.col("_key"))
    hot, rest = F.broadcast(values.filter(often)), values.filter(~often)
    found = rows.join(hot, same).unionByName(rows.join(hot, same, "left_anti").join(rest, same))
    return found.drop("_key", count)


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with all columns but the ``used`` ones in a struct, out of the way of names that an operator adds."""
    others = [F.col(f"`{c}`").alias(c) for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(0).alias("_nothing"), *others).alias("_own"))


def bring_back(columns: list[str], *used: str) -> list[Column]:
    """The documents' own columns again, in their order."""
    return [F.col(c) if c in used else F.col("_own")[c].alias(c) for c in columns]


def whole_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``id`` and ``text`` of the wanted rows, read again by ``doc_id`` and the text's ``mark``."""
    rows = docs.select(F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_mark"), "text")
    same = F.col("_doc").eqNullSafe(F.col("doc_id")) & (F.col("_mark") == F.col("mark"))
    return rows.join(wanted, same).select("id", "text").dropDuplicates(["id"])
