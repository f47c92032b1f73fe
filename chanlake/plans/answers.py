"""Asking the ten questions of a stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.operators.questions import QUESTIONS, ask


def ask_question(wh: dict[str, DataFrame], title: str) -> DataFrame:
    """Answer one of the ten questions, chosen by its title as listed to users."""
    return ask(wh, title)


def answer_all_questions(spark: SparkSession, wh: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Run all ten questions and write each result to ``<out_root>/<question>``.

    Results of an earlier run in the same folder are replaced. Returns the
    row count of each written result as read back.
    """
    counts = []
    for name, question in QUESTIONS.items():
        path = f"{out_root.rstrip('/')}/{name}"
        result = question(wh)
        result.write.mode("overwrite").parquet(path)
        written = spark.read.schema(result.schema).parquet(path)
        counts.append(
            written.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("question"), "row_count")
        )
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out.select("question", F.col("row_count").cast("bigint"))
