"""CSV exports for dashboard tools, with a header row, nulls as empty fields and doubled quotes."""

from pyspark.sql import DataFrame

from tripledger.schemas import Columns, to_ddl
from tripledger.sources.files import Folder

# Spreadsheet tools are limited to 2**20 rows. A mart below this size is exported as a single file.
ROWS_PER_FILE = 1_000_000

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class CsvExports:
    """Reads and writes CSV exports, each stored as a `<name>.csv` directory of part files."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def write(self, name: str, rows: DataFrame) -> int:
        """Overwrite an export with the rows of a materialized table and return the row count."""
        row_count = rows.count()
        output_df = rows.repartition(max(-(-row_count // ROWS_PER_FILE), 1))
        output_df = output_df.sortWithinPartitions(rows.columns)
        output_df.write.options(**CSV_OPTIONS).csv(self._path(name), mode="overwrite")
        return row_count

    def read(self, name: str, columns: Columns) -> DataFrame:
        """Read an export with `columns` as its schema. A mismatched header fails the read."""
        reader = self.folder.spark.read.schema(to_ddl(columns)).options(**CSV_OPTIONS)
        return reader.csv(
            self._path(name), multiLine=True, enforceSchema=False, mode="FAILFAST"
        )

    def _path(self, name: str) -> str:
        return f"{self.folder.path}/{name}.csv"
