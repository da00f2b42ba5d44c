"""Reading the collection's tables and writing intermediate ones to the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.session import new_work_dir

# ASCII white space separates words in every operator of this package.
SPACE_CLASS = r"[\x20\x09-\x0D]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str, rows_at_once: int | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared checkpoint folder and read it back.

    This cuts lineage: a lost executor re-reads the written table instead of recomputing it. Tables with rows of several
    MB are written and read ``rows_at_once``, as Parquet would otherwise hold at least a hundred in memory.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.options(**{"parquet.block.row.count.limit": rows_at_once} if rows_at_once else {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words_of(text: Column) -> Column:
    """The words of a text: maximal runs of anything but ASCII white space; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_CLASS + "+"), "")


def count_words(text: Column) -> Column:
    return F.size(words_of(text)).cast("long")


def with_small_side(df: DataFrame, rows: int, limit: int = 500_000) -> DataFrame:
    """Let a join broadcast ``df`` if its known row count is small; otherwise Spark plans the join."""
    return F.broadcast(df) if rows <= limit else df


def beside_each(blocks: DataFrame, packs: DataFrame, n: int) -> DataFrame:
    """Each of the ``n`` rows of ``blocks`` beside every row of the much smaller ``packs``.

    The blocks are dealt out once by their unique number ``block``, and each task gets one copy of the packs. There are
    as many tasks as blocks, so a task holds a few blocks however many there are.
    """
    tasks = max(1, n)
    dealt = blocks.withColumn("task", F.pmod(F.xxhash64("block"), F.lit(tasks)).cast("int"))
    copies = packs.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
    return dealt.repartitionById(tasks, "task").join(copies.repartitionById(tasks, "task"), "task").drop("task")
