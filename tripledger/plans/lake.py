"""Standard layout of the data lake layers under one root folder."""

from tripledger.analytics.marts import MART_COLUMNS
from tripledger.schemas import STORED_TRIP
from tripledger.sources.exports import CsvExports
from tripledger.sources.files import Folder
from tripledger.sources.raw import RawLayer
from tripledger.sources.staged import StagedLayer
from tripledger.sources.state import IngestLog
from tripledger.sources.tables import DatePartitionedTable, TripsTable, Warehouse

TRIPS_TABLE = "stg_trips"


class Lake:
    """Input and output locations for all jobs. Nothing is created until a job needs it."""

    def __init__(self, root: Folder, database: str | None = None) -> None:
        self.root = root
        self.raw = RawLayer(root / "raw")
        self.log = IngestLog(root / "state")
        self.rejects = root / "rejects"
        self.rejected_lines = root / "rejected_lines"
        self.repairs = root / "repairs"
        self.pulls = root / "pulls"
        self.staged = StagedLayer(root / "staging")
        self.broken_lines = root / "broken_lines"
        self.warehouse = Warehouse(root / "warehouse", database)
        self.exports = CsvExports(root / "exports")

    @property
    def trips(self) -> TripsTable:
        """Open the trips table, creating it or adding missing columns as needed."""
        return TripsTable(self.warehouse, TRIPS_TABLE, STORED_TRIP)

    @property
    def marts(self) -> dict[str, DatePartitionedTable]:
        return {name: self.mart(name) for name in MART_COLUMNS}

    def mart(self, name: str) -> DatePartitionedTable:
        return DatePartitionedTable(self.warehouse, name, MART_COLUMNS[name])

    def require(self, *tables: str) -> None:
        """Raise if any of `tables` is missing, so nothing is published from a mistyped root."""
        for name in tables:
            if not (self.warehouse.folder / name).exists():
                raise FileNotFoundError(f"{self.root.path} has no table {name}")
