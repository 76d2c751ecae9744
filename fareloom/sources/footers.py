"""Read column names from the footer of each Parquet file in a table.

Spark infers a table's schema from one file and fills columns missing from other files with nulls,
so a loader that drops a column would otherwise go unnoticed.
"""

from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def read_column_sets(spark: SparkSession, files: Sequence[str]) -> dict[str, set[str]]:
    """Return each distinct set of lowercase column names in ``files``, keyed by a sample file.

    Executors read the footers with Arrow. Files that Arrow cannot read fall back to Spark.
    """

    # Nested functions are pickled by value, so executors do not need this package installed.
    def read_footers(batches):
        def read_column_names(file: str) -> list[str] | None:
            try:
                file_system, path = FileSystem.from_uri(file.replace("s3a:", "s3:", 1))
                return sorted(pq.read_schema(path, filesystem=file_system).names)
            except (OSError, pa.ArrowException):
                return None

        for batch in batches:
            names_per_file = [
                read_column_names(file) for file in batch["file"].to_pylist()
            ]
            yield batch.append_column(
                "names", pa.array(names_per_file, pa.list_(pa.string()))
            )

    file_columns = [(file, None) for file in files]
    if len(files) > 1:
        file_columns = (
            spark.createDataFrame([(file,) for file in files], "file string")
            .mapInArrow(read_footers, "file string, names array<string>")
            .groupBy("names", expr("if(names IS NULL, file, NULL)"))
            .agg(F.min("file").alias("file"))
            .select("file", "names")
            .collect()
        )
    return {
        file: {
            name.lower() for name in names or spark.read.parquet(unquote(file)).columns
        }
        for file, names in file_columns
    }
