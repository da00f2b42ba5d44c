"""Small made-up documents with the odd cases every operator must take."""

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def documents(spark, rows, extra=""):
    """Rows of (doc_id, text, source) as a table; ``extra`` adds constant columns by SQL."""
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return df.selectExpr("*", extra) if extra else df
