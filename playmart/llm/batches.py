"""How many texts Python gets at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Spark hands Python 10,000 rows at once by default, which for whole texts
#: takes hundreds of megabytes per worker.
TEXTS_PER_BATCH = 1000


def in_short_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with the session set to pass at most TEXTS_PER_BATCH rows at a time."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))
    return docs
