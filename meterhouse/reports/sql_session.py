"""Read-only SQL access to a warehouse that other jobs load concurrently."""

from threading import Lock

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from meterhouse.errors import NotAQuery
from meterhouse.reports.views import published_snapshot, register_views
from meterhouse.warehouse.store import Warehouse


class SqlSession:
    """Opens the warehouse at a given location and checks for a newer commit before each query.

    The tables and `v_*` report views are registered in a dedicated Spark session, so readers of
    different warehouses are isolated from each other.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._warehouse = Warehouse(spark.newSession(), location)
        self._version: int | None = None
        self._lock = Lock()

    def sql(self, query: str) -> DataFrame:
        """Run a query on the latest published snapshot. Later loads do not affect the result."""
        spark = self._warehouse.spark
        try:
            spark._jsparkSession.sessionState().sqlParser().parseQuery(query)
        except ParseException as error:
            raise NotAQuery(f"only queries can be run here: {error}") from error
        with self._lock:
            snapshot = published_snapshot(self._warehouse)
            if snapshot.version != self._version:
                register_views(snapshot)
                self._version = snapshot.version
            return spark.sql(query)
