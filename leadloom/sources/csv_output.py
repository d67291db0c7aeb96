"""Job output as a directory of CSV files with headers, for spreadsheets and other tools."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadloom.scratch import checkpoint_and_count, release_checkpoints
from leadloom.sources import files

CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}


@dataclass(frozen=True)
class CsvFolder:
    """A CSV directory that round-trips quotes, line breaks, surrounding whitespace and null versus ''."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the rows written by the last overwrite."""
        # Use a null sentinel that never occurs in the data, so an unquoted empty field is null and a quoted one is ''.
        path = files.without_patterns(self.path)
        return self.spark.read.csv(
            path, self.schema, multiLine=True, nullValue="\uffff", **CSV_OPTIONS
        )

    def overwrite(self, df: DataFrame) -> int:
        """Materialize `df`, then overwrite any previous output and return the row count.

        Raises `FileExistsError` if the directory contains anything else, so that a mistyped path cannot cause data loss.
        """
        if not files.contains_only_matching(
            self.spark, self.path, "{part-*.csv,_SUCCESS,_temporary}"
        ):
            raise FileExistsError(
                f"{self.path} holds other files than an earlier CSV result"
            )
        df, count = checkpoint_and_count(df)
        df.write.csv(
            self.path,
            "overwrite",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            **CSV_OPTIONS,
        )
        release_checkpoints(df)
        return count
