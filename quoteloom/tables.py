"""The tables of one store: registered in the session's catalog and described beside their data.

A catalog may forget: Spark's default one ends with the application, and a copied
folder is unknown to any.  So the definition and the properties of every table
are also kept in a small log in the store's folder, and a session that does not
know the database registers its tables again from there, partitions included.
"""

from __future__ import annotations

import json
import time

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import types as T

from quoteloom.operators.series import local_table, sql_text
from quoteloom.session import new_path

LOG = "table_log"
_ENTRY = T.StructType().add("at", T.LongType()).add("name", T.StringType()).add("definition", T.StringType()).add("properties", T.StringType())


class StoreTables:
    """Creates, finds and drops the tables under ``location``.  One writer at a time."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        self.reopened = self._open()

    def full_name(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def _open(self) -> bool:
        """Create or find the database; True if its tables were registered from the log."""
        if self.spark.catalog.databaseExists(self.database):
            return False
        known = self._logged()
        # Spark makes no table over files that are there already, so such tables start elsewhere and are then moved to them.
        home = new_path(self.spark, "catalog") if known else self.location
        self.spark.sql(f"CREATE DATABASE `{self.database}` LOCATION {sql_text(home)}")
        for name, (definition, properties) in known.items():
            self._register(name, definition, properties)
            if "PARTITIONED BY" in definition:
                self.spark.sql(f"ALTER TABLE {self.full_name(name)} RECOVER PARTITIONS")
        return bool(known)

    def _logged(self) -> dict[str, tuple[str, dict[str, str]]]:
        """Definition and properties of each table that the log describes and nobody has dropped."""
        try:
            entries = self.spark.read.schema(_ENTRY).json(f"{self.location}/{LOG}").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        last = {e.name: e for e in sorted(entries, key=lambda e: e["at"])}
        return {name: (e.definition, json.loads(e.properties)) for name, e in last.items() if e.definition}

    def _log(self, tables: dict[str, tuple[str, dict[str, str]]]) -> None:
        at = time.time_ns()
        rows = [{"at": at, "name": name, "definition": d, "properties": json.dumps(p)} for name, (d, p) in tables.items()]
        local_table(self.spark, rows, _ENTRY).coalesce(1).write.mode("append").json(f"{self.location}/{LOG}")

    def _register(self, name: str, definition: str, properties: dict[str, str]) -> None:
        self.spark.sql(f"CREATE TABLE {self.full_name(name)} {definition}")
        home = self.spark.catalog.getDatabase(self.database).locationUri
        if not home.rstrip("/").endswith(self.location.split(":", 1)[-1]):
            self.spark.sql(f"ALTER TABLE {self.full_name(name)} SET LOCATION {sql_text(f'{self.location}/{name}')}")
        self._put(name, properties | {"definition": definition})

    def create(self, tables: dict[str, tuple[str, dict[str, str]]]) -> None:
        """Create those of ``tables`` (name: columns and layout, properties) that are missing."""
        missing = {name: t for name, t in tables.items() if not self.spark.catalog.tableExists(f"{self.database}.{name}")}
        if missing:
            self._log(missing)
            for name, (definition, properties) in missing.items():
                self._register(name, definition, properties)

    def drop(self, name: str) -> None:
        """Drop a table and its files; nothing happens if it is gone."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name(name)}")
        self._log({name: ("", {})})

    def properties(self, name: str) -> dict[str, str]:
        return dict(map(tuple, self.spark.sql(f"SHOW TBLPROPERTIES {self.full_name(name)}").collect()))

    def _put(self, name: str, values: dict[str, str]) -> None:
        listed = ", ".join(f"{sql_text(k)} = {sql_text(v)}" for k, v in values.items())
        self.spark.sql(f"ALTER TABLE {self.full_name(name)} SET TBLPROPERTIES ({listed})")

    def set_properties(self, name: str, lasting: bool = True, **values: str) -> None:
        """Change properties in one step; those that are not ``lasting`` only in the catalog."""
        if lasting:
            known = self.properties(name) | values
            self._log({name: (known.pop("definition"), known)})
        self._put(name, values)
