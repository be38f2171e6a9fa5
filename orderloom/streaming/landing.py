"""Read landing directories as streams and replay historical data through them."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.types import StructType

from orderloom.scratch import new_scratch_folder

# Caps the micro-batch size, and so the data per hot key, regardless of the size of the backlog.
BATCH_BYTES = 64 * 2**30


def landing_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the Parquet files under ``path`` recursively as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    # Moved files keep their modification time, and by default those over a week old are skipped.
    return reader.option("maxFileAge", "36500d").parquet(path, recursiveFileLookup=True)


def replay(
    *tables: tuple[DataFrame, str], num_installments: int = 3
) -> Iterator[list[DataFrame]]:
    """Replay each ``(DataFrame, ordering column)`` pair into a landing directory in installments.

    Yields one stream per table after each installment lands. Running a streaming job on every
    yield processes the history the same way as live data: by resuming from its checkpoint.
    """
    spark = tables[0][0].sparkSession
    folders = [new_scratch_folder(spark, "replay") for _ in tables]
    streams = []
    for (df, order_col), folder in zip(tables, folders):
        numbered_df = df.withColumn(
            "installment", _assign_installment(df, order_col, num_installments)
        )
        (folder / "waiting").write(numbered_df, "installment")
        streams.append(
            landing_stream(spark, (folder / "landing").create().path, df.schema)
        )
    for installment in range(num_installments):
        for folder in folders:
            partition_dir = folder / "waiting" / f"installment={installment}"
            if partition_dir.exists():
                partition_dir.move_to(folder / "landing" / str(installment))
        yield streams


def _assign_installment(df: DataFrame, order_col: str, num_installments: int) -> Column:
    """Assign each row a zero-based installment index by approximate quantiles of ``order_col``."""
    quantiles = [i / num_installments for i in range(1, num_installments + 1)]
    bounds = (
        df.agg(percentile_approx(order_col, quantiles).cast("array<string>")).first()[0]
        or []
    )
    exceeds_bounds = [
        col(order_col) > lit(bound).cast(df.schema[order_col].dataType)
        for bound in bounds[:-1]
    ]
    return sum(
        (condition.eqNullSafe(True).cast("int") for condition in exceeds_bounds), lit(0)
    )
