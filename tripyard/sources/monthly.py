"""Monthly trip files, named like `yellow_tripdata_2021-03.csv.gz`.

A month may be one file or a folder of part files under that name.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tripyard import storage
from tripyard.schemas import DATE, TEXT, Service

_FILE_NAME_INFIX = "_tripdata_"
_MONTH_GLOB = "[0-9][0-9][0-9][0-9]-{0[1-9],1[0-2]}"


@dataclass(frozen=True)
class MonthlyFiles:
    """A folder of monthly files in one format, such as `csv`, `csv.gz` or `parquet`."""

    root: str
    extension: str

    def pattern(self, service: Service, month_glob: str = "*") -> str:
        """Return the glob for a service's files in months matching `month_glob`, e.g. `2019-*`."""
        return (
            f"{self.root}/{service.name}{_FILE_NAME_INFIX}{month_glob}.{self.extension}"
        )

    def path(self, service: Service, month: date) -> str:
        """Return the file path for a service and month."""
        return self.pattern(service, month.isoformat()[:7])

    def find(
        self,
        spark: SparkSession,
        service: Service,
        start_date: date = date.min,
        end_date: date = date.max,
    ) -> dict[date, str]:
        """Return existing paths by month, oldest first, including the start and end months."""
        paths = storage.glob_paths(spark, self.pattern(service, _MONTH_GLOB))
        paths_by_month = {
            date.fromisoformat(path.rpartition(_FILE_NAME_INFIX)[2][:7] + "-01"): path
            for path in paths
        }
        start_month = start_date.replace(day=1)
        return {
            month: path
            for month, path in paths_by_month.items()
            if start_month <= month <= end_date
        }


def file_name(service: Service, month: Column, extension: str) -> Column:
    """Build the file name for a service and month."""
    year_month = F.substring(month.cast(TEXT), 1, 7)
    return F.concat(
        F.lit(service.name + _FILE_NAME_INFIX), year_month, F.lit(f".{extension}")
    )


def source_month() -> Column:
    """Return the month in a row's source file name, or null if there is none."""
    year_month = F.substring(
        F.substring_index("_metadata.file_path", _FILE_NAME_INFIX, -1), 1, 7
    )
    return year_month.try_cast(DATE)
