"""Bounded training samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_sample(rows: DataFrame, label: str, rows_per_label: int, seed: int = 11, most_labels: int = 1000) -> tuple[DataFrame, dict]:
    """About ``rows_per_label`` rows of each label, and how many rows each label has.

    Rows without a label are left out, and so are all but the ``most_labels``
    most frequent labels. The sample's size does not depend on the number of rows.
    """
    counts = rows.filter(F.col(label).isNotNull()).groupBy(label).count().orderBy(F.desc("count"), label)
    known = {r[0]: r[1] for r in counts.limit(most_labels).collect()}
    fractions = {k: min(1.0, rows_per_label / n) for k, n in known.items()}
    if not known:
        return rows.limit(0), known
    return rows.sampleBy(label, fractions, seed), known
