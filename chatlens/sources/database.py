"""JDBC reads and writes against a user-managed relational database."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from contextlib import closing, suppress
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from chatlens.session import materialize, scratch_folder

URL_SETTING = "spark.chatlens.database.url"
CONNECTIONS_SETTING = "spark.chatlens.database.connections"
TYPE_SETTING = "spark.chatlens.database.type.{}"
MAX_CONNECTIONS = 8

# Standard SQL column types and their dialect-specific overrides.
_STANDARD_TYPES = {
    "string": "CLOB",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "timestamp": "TIMESTAMP",
}
_DIALECT_TYPES = {
    "mariadb": {"string": "LONGTEXT", "timestamp": "DATETIME(6)"},
    "mysql": {"string": "LONGTEXT", "timestamp": "DATETIME(6)"},
    "oracle": {"bigint": "NUMBER(19)"},
    "postgresql": {"string": "TEXT", "timestamp": "TIMESTAMP WITH TIME ZONE"},
}
# Dialects that use RENAME TABLE, and those where multiple renames are atomic only in one statement.
_RENAME_TABLE_DIALECTS = ("db2", "derby")
_MULTI_RENAME_DIALECTS = ("mariadb", "mysql")

_PARTITION_COLUMN = "chatlens_part"
_KEY, _KEY_TYPE = "chatlens_key", "CHAR(64)"
_MAX_LOAD_ATTEMPTS = 3


class KeyedChange(NamedTuple):
    """A change set: delete every ``key`` found in ``rows`` or ``cleared``, then insert ``rows``."""

    key: str
    rows: DataFrame
    cleared: DataFrame | None = None


@dataclass(frozen=True)
class Database:
    """A JDBC database, defined by its ``url``, connection ``options`` and connection limit.

    ``column_types`` overrides the database's type for any of Spark's ``string``, ``int``,
    ``bigint`` and ``timestamp``. Strings map to an unbounded text type by default.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = MAX_CONNECTIONS
    column_types: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Configure from ``spark.chatlens.database.url``, ``.connections`` and ``.type.<name>``.

        In single-process local mode the URL is optional and defaults to a new embedded Derby
        database. No server is started, so separate executors would not be able to reach it.
        """
        url = spark.conf.get(URL_SETTING, None)
        if not url:
            if spark.sparkContext.master.split("[")[0] != "local":
                raise ValueError(
                    f"set {URL_SETTING} to a database that all executors can reach"
                )
            folder = urlparse(scratch_folder(spark, "database")).path
            spark._jvm.System.setProperty("derby.stream.error.file", f"{folder}.log")
            url = f"jdbc:derby:{folder};create=true"
        types = {
            name: spark.conf.get(TYPE_SETTING.format(name), None)
            for name in _STANDARD_TYPES
        }
        return cls(
            url,
            max_connections=int(
                spark.conf.get(CONNECTIONS_SETTING, str(MAX_CONNECTIONS))
            ),
            column_types={
                name: sql_type for name, sql_type in types.items() if sql_type
            },
        )

    def replace(self, table: str, df: DataFrame) -> None:
        """Create or replace a single table. See :meth:`publish`."""
        self.publish({table: df})

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Create or replace tables with explicit column types. Arrays are stored as JSON text.

        Rows are computed at full cluster parallelism and loaded into staging tables. Once all are
        loaded, they are swapped with the live tables, in one transaction where the database
        supports it. Until then, and after any failure, readers see the previous data.
        """
        spark = next(iter(tables.values())).sparkSession
        run_id = uuid.uuid4().hex[:8]
        staging = {table: f"{table}_new_{run_id}" for table in tables}
        try:
            for table, df in tables.items():
                self._load(staging[table], df)
            backups = {
                name: f"{name}_old_{run_id}"
                for name in tables
                if self.exists(spark, name)
            }
            self._rename(spark, [*backups.items(), *zip(staging.values(), staging)])
        except BaseException:
            self._discard(spark, staging.values())
            raise
        self._execute(spark, *(f"DROP TABLE {name}" for name in backups.values()))

    def update(self, changes: Mapping[str, KeyedChange]) -> None:
        """Upsert or delete rows by key, across all tables in one transaction.

        Only the changes are sent, through staging tables, and the live tables keep their views and
        grants. The operation is idempotent. Missing tables are created; tables created by
        :meth:`publish` cannot be updated.

        Keys are strings or integers. They are matched on an indexed hash in the added column
        ``chatlens_key``, so null, padded and very long keys match exactly under any collation.
        """
        spark = next(iter(changes.values())).rows.sparkSession
        run_id = uuid.uuid4().hex[:8]
        staging = {
            table: (f"{table}_new_{run_id}", f"{table}_key_{run_id}")
            for table in changes
        }
        try:
            batches = [
                self._stage(table, changes[table], *staging[table]) for table in changes
            ]
            self._execute(
                spark, *(statement for batch in batches for statement in batch)
            )
        finally:
            self._discard(spark, (name for names in staging.values() for name in names))

    def exists(self, spark: SparkSession, table: str) -> bool:
        """Return whether ``table`` exists and is readable."""
        with self._connect(spark) as connection, closing(
            connection.createStatement()
        ) as statement:
            try:
                statement.executeQuery(f"SELECT 1 FROM {table} WHERE 1 = 0")
            except Py4JJavaError:
                return False
        return True

    def read(
        self, spark: SparkSession, table: str, schema: str, split_by: str
    ) -> DataFrame:
        """Read a table in parallel, partitioned by the length of text column ``split_by``."""
        shard = f"MOD(COALESCE(LENGTH({self._quoted(spark, split_by)}), 0), {self.max_connections})"
        predicates = [
            f"{shard} = {shard_id}" for shard_id in range(self.max_connections)
        ]
        df = spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._properties()
        )
        struct_type = StructType.fromDDL(schema)
        array_cols = {
            f.name: F.from_json(f.name, f.dataType) for f in _array_fields(struct_type)
        }
        columns = [F.col(f.name).cast(f.dataType) for f in struct_type]
        return df.withColumns(array_cols).select(columns)

    def _stage(
        self, table: str, change: KeyedChange, row_table: str, key_table: str
    ) -> list[str]:
        """Load a change set into staging tables and return the SQL statements that apply it."""
        spark = change.rows.sparkSession
        key_hash = F.coalesce(
            F.sha2(F.col(change.key).cast("string"), 256), F.lit("null")
        )
        df = change.rows.withColumn(_KEY, key_hash)
        key = self._quoted(spark, _KEY)
        self._load(row_table, df)
        if not self.exists(spark, table):
            create_index = f"CREATE INDEX {table}_by_key ON {table} ({key})"
            return [*self._renaming([(row_table, table)]), create_index]
        keys = df.select(_KEY)
        if change.cleared is not None:
            keys = keys.union(change.cleared.select(key_hash))
        self._load(key_table, keys.distinct())
        # A unique index lets the query planner look up each key instead of scanning the table.
        self._execute(
            spark, f"CREATE UNIQUE INDEX {key_table}_once ON {key_table} ({key})"
        )
        columns = ", ".join(self._quoted(spark, name) for name in df.columns)
        return [
            f"DELETE FROM {table} WHERE {table}.{key} IN (SELECT {key} FROM {key_table})",
            f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {row_table}",
        ]

    def _load(self, staging: str, df: DataFrame) -> None:
        """Load ``df`` into a new table exactly once, even if tasks run twice or fail midway.

        Each row is tagged with its partition ID during the load. Any partition whose row count in
        the database does not match is deleted and rewritten.
        """
        spark = df.sparkSession
        part = self._quoted(df.sparkSession, _PARTITION_COLUMN)
        json_cols = {f.name: F.to_json(f.name) for f in _array_fields(df.schema)}
        df = materialize(
            df.withColumns({**json_cols, _PARTITION_COLUMN: F.spark_partition_id()})
        )
        types = {
            **_STANDARD_TYPES,
            **_DIALECT_TYPES.get(self._product, {}),
            **self.column_types,
        }
        sql_types = {
            name: _KEY_TYPE if name == _KEY else types[dtype]
            for name, dtype in df.dtypes
        }
        columns = (
            f"{self._quoted(spark, name)} {dtype}" for name, dtype in sql_types.items()
        )
        self._execute(spark, f"CREATE TABLE {staging} ({', '.join(columns)})")
        expected = dict(df.groupBy(_PARTITION_COLUMN).count().collect())
        pending_df = df
        for _ in range(_MAX_LOAD_ATTEMPTS):
            self._append(staging, pending_df)
            actual = self._pairs(
                spark, f"SELECT {part}, COUNT(*) FROM {staging} GROUP BY {part}"
            )
            retry_ids = [
                pid for pid, count in expected.items() if actual.get(pid) != count
            ]
            if not retry_ids:
                break
            self._execute(
                spark, *(f"DELETE FROM {staging} WHERE {part} = {n}" for n in retry_ids)
            )
            pending_df = df.filter(F.col(_PARTITION_COLUMN).isin(retry_ids))
        # Dropping the column prevents late inserts from speculative or zombie task attempts.
        self._execute(spark, f"ALTER TABLE {staging} DROP COLUMN {part}")
        if self._pairs(spark, f"SELECT 0, COUNT(*) FROM {staging}")[0] != sum(
            expected.values()
        ):
            raise RuntimeError(
                f"{staging} does not hold the rows that were written to it"
            )

    def _append(self, table: str, df: DataFrame) -> None:
        coalesced_df = df.coalesce(self.max_connections)
        coalesced_df.write.jdbc(self.url, table, "append", self._properties())

    def _rename(self, spark: SparkSession, renames: list[tuple[str, str]]) -> None:
        self._execute(spark, *self._renaming(renames))

    def _renaming(self, renames: list[tuple[str, str]]) -> list[str]:
        if self._product in _MULTI_RENAME_DIALECTS:
            return [
                "RENAME TABLE " + ", ".join(f"{old} TO {new}" for old, new in renames)
            ]
        if self._product in _RENAME_TABLE_DIALECTS:
            return [f"RENAME TABLE {old} TO {new}" for old, new in renames]
        return [f"ALTER TABLE {old} RENAME TO {new}" for old, new in renames]

    def _discard(self, spark: SparkSession, staging_tables: Iterable[str]) -> None:
        for name in staging_tables:
            with suppress(Py4JJavaError):
                self._execute(spark, f"DROP TABLE {name}")

    def _execute(self, spark: SparkSession, *statements: str) -> None:
        """Run statements in one transaction."""
        with self._connect(spark) as connection, closing(
            connection.createStatement()
        ) as statement:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    statement.executeUpdate(sql)
                connection.commit()
            finally:
                connection.rollback()

    def _pairs(self, spark: SparkSession, query: str) -> dict[int, int]:
        with self._connect(spark) as connection, closing(
            connection.createStatement()
        ) as statement:
            result_set = statement.executeQuery(query)
            pairs = {}
            while result_set.next():
                key = result_set.getLong(1)
                pairs[key] = result_set.getLong(2)
        return pairs

    def _quoted(self, spark: SparkSession, column: str) -> str:
        dialects = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.url).quoteIdentifier(column)

    @property
    def _product(self) -> str:
        return self.url.split(":")[1]

    def _properties(self) -> dict[str, str]:
        return {"batchsize": "5000", "fetchsize": "5000", **self.options}

    def _connect(self, spark: SparkSession) -> closing:
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        return closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        )


def _array_fields(schema: StructType) -> list:
    return [f for f in schema if isinstance(f.dataType, ArrayType)]
