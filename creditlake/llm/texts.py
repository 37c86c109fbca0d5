"""What the text operators share: words, documents and tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.workspace import new_work_dir


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def whole_text(text: Column) -> Column:
    """The text, with NULL as the empty text."""
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for NULL.

    Only ASCII white space separates words.  Splitting at a single blank avoids the regex engine.
    """
    return F.array_remove(F.split(F.regexp_replace(whole_text(text), "[\\t-\\r]+", " "), " "), "")


#: Rows of a few numbers that may be sent to every task (some 16 MB).
MOST_SENT = 1 << 20


def sent_if_small(rows: DataFrame) -> DataFrame:
    """``rows``, a stored table, marked for sending if it is small, so that whole texts need not move to be joined with it."""
    return F.broadcast(rows) if rows.count() <= MOST_SENT else rows


def sorted_join(rows: DataFrame) -> DataFrame:
    """``rows``, marked to be joined by sorting both sides.

    For tables that grow with the corpus: a few MB in compressed files can be many times that in memory,
    and a table sent to all tasks passes through the driver whole.
    """
    return rows.hint("merge")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: cuts the lineage, survives lost executors."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
