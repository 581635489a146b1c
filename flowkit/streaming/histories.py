"""A stored table that each micro-batch updates for the keys it names, and for no others.

The rows of every batch are kept, and the table is worked out from them.  A row may
therefore arrive late, repeatedly or in any order.  Both are stored with a folder per
key, so a batch reads and rewrites only the folders of its own keys.  A batch that is
repeated, or was broken off at any point, replaces what it wrote before, and the table
comes out the same.  Use it where keys number in the thousands, not millions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowkit.operators.relate import maybe_broadcast
from flowkit.streaming.jobs import Work

FOLDER = "key_folder"


def update_histories(batch: DataFrame, batch_id: int, work: Work, keys: Sequence[str],
                     derive: Callable[[DataFrame], DataFrame]) -> None:
    """Keep the rows of ``batch`` and rewrite the histories of the ``keys`` it names.

    ``derive`` makes the histories from all rows of some keys.  They are stored in ``work.out``.
    """
    spark, rows = batch.sparkSession, work.sub("rows").root
    # Text, since folder names are read back as text; null and empty keys have hashes of their own.
    named = F.sha2(F.to_json(F.struct(*keys), {"ignoreNullFields": "false"}), 256)
    own = f"{rows}/batch={batch_id}"
    batch.withColumn(FOLDER, named).repartition(FOLDER).write.mode("overwrite").partitionBy(FOLDER).parquet(own)
    stored = spark.read.schema(f"{batch.schema.toDDL()}, batch long, {FOLDER} string").parquet(rows)
    touched = maybe_broadcast(stored.where(F.col("batch") == batch_id).select(FOLDER).distinct())
    whole = stored.where(F.col("batch") <= batch_id).join(touched, FOLDER, "left_semi")
    histories = derive(whole.drop("batch", FOLDER)).withColumn(FOLDER, named)
    (histories.repartition(FOLDER).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(FOLDER).parquet(work.out))
