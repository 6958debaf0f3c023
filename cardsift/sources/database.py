"""Parallel JDBC reads and writes for the feature table."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nvl, timestamp_micros

from cardsift.functions.clock import ntz_to_utc, format_utc_timestamp
from cardsift.schema import FEATURE_TABLE_SCHEMA, SchemaError
from cardsift.session import DATABASE_CONNECTIONS, DATABASE_RANGE_ROWS, is_local
from cardsift.sources.files import HadoopPath
from cardsift.sources.scratch import new_scratch_path

# Session config prefix for connection settings: url, table and any JDBC option, such as user.
SETTINGS_PREFIX = "spark.cardsift.jdbc."

INDEXED_COLUMNS = ("transaction_ts", "card_id", "class", "transaction_hour")

_HISTOGRAM_BUCKETS = 32
_SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
    "boolean": "BOOLEAN",
}
_CARD_ID_SQL_TYPE = "VARCHAR(512)"


class DatabaseError(RuntimeError):
    """Raised when the database is unreachable or the table does not exist."""


class _Dialect(NamedTuple):
    """Database-specific SQL: identifier quote, timestamp type without time zone, and hour extraction template."""

    quote: str = '"'
    timestamp: str = "TIMESTAMP"
    hour: str = "EXTRACT(HOUR FROM {})"


_DIALECTS = {
    "derby": _Dialect(hour="HOUR({})"),
    "mysql": _Dialect(quote="`", timestamp="DATETIME(6)"),
    "mariadb": _Dialect(quote="`", timestamp="DATETIME(6)"),
}


class _IdRange(NamedTuple):
    first: int
    last: int
    rows: int


@dataclass(frozen=True)
class DatabaseTable:
    """A feature table accessed over JDBC, with primary key ``id``.

    ``transaction_ts`` is stored in UTC without a time zone. It is read and written as a string, because
    JDBC would otherwise shift it by the JVM time zone. Externally created tables may instead use a timestamp
    with time zone or epoch microseconds. ``table`` may be schema-qualified.
    """

    spark: SparkSession
    url: str = field(repr=False)
    table: str = "transactions_clean"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(
        cls, spark: SparkSession, table: str | None = None
    ) -> DatabaseTable | None:
        """Create an instance from the session's JDBC settings, or return ``None`` if no URL is configured."""
        settings = {
            key.removeprefix(SETTINGS_PREFIX): spark.conf.get(key)
            for key in spark.conf.getAll
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in settings:
            return None
        url = settings.pop("url")
        configured_table = settings.pop("table", cls.table)
        return cls(spark, url, table or configured_table, settings)

    @classmethod
    def embedded(cls, spark: SparkSession) -> DatabaseTable:
        """Return a table in a new embedded Derby database, visible only to this process. No server is started."""
        folder = HadoopPath(spark, new_scratch_path(spark, "database"))
        local_path = folder.on_local_disk()
        if local_path is None or not is_local(spark):
            raise DatabaseError(
                f"Executors cannot reach an embedded database; set {SETTINGS_PREFIX}url."
            )
        folder.make_folder()
        spark._jvm.System.setProperty(
            "derby.stream.error.file", f"{local_path}/derby.log"
        )
        return cls(spark, f"jdbc:derby:{local_path}/data;create=true")

    def write(self, features: DataFrame) -> None:
        """Overwrite the table, with a primary key on ``id`` and an index on each of the ``INDEXED_COLUMNS``.

        Rows are written to a staging table. One transaction then rebuilds the target from the deduplicated rows and
        drops staging, so task retries add no duplicates and an interrupted run leaves the previous table in place.
        """
        schema, _, name = self.table.rpartition(".")
        staging_table = f"{self.table}_staging"
        dialect = self._dialect
        sql_types = _SQL_TYPES | {
            "string": _CARD_ID_SQL_TYPE,
            "timestamp": dialect.timestamp,
        }
        column_defs = (
            f"{self._quoted(column.name)} {sql_types[column.dataType.simpleString()]}"
            for column in FEATURE_TABLE_SCHEMA
        )
        # Spark binds null strings as CLOB, which some databases reject for VARCHAR, so encode null as "".
        df = features.select(*FEATURE_TABLE_SCHEMA.names).withColumn(
            "transaction_ts", nvl(format_utc_timestamp(), lit(""))
        )
        select_list = self._columns(f"CAST(NULLIF({{}}, '') AS {dialect.timestamp})")
        options = {
            "numPartitions": str(DATABASE_CONNECTIONS.of(self.spark)),
            "createTableColumnTypes": f"card_id {_CARD_ID_SQL_TYPE}, transaction_ts VARCHAR(32)",
        }
        with self._explained("write"), closing(self._connect()) as connection:
            statement = connection.createStatement()
            if schema and not _result_set_contains(
                connection.getMetaData().getSchemas(), schema
            ):
                statement.execute(f"CREATE SCHEMA {schema}")
            df.write.jdbc(
                self.url, staging_table, "overwrite", {**options, **self.options}
            )
            swap_statements = [
                *(
                    [f"DROP TABLE {self.table}"]
                    if _exists(statement, self.table)
                    else []
                ),
                f"CREATE TABLE {self.table} ({', '.join(column_defs)}, PRIMARY KEY ({self._id}))",
                f"INSERT INTO {self.table} SELECT DISTINCT {select_list} FROM {staging_table}",
                *(
                    f"CREATE INDEX {name}_by_{column} ON {self.table} ({self._quoted(column)})"
                    for column in INDEXED_COLUMNS
                ),
                f"DROP TABLE {staging_table}",
            ]
            connection.setAutoCommit(False)
            try:
                for sql in swap_statements:
                    statement.execute(sql)
                connection.commit()
            finally:
                connection.rollback()

    def read(self, *, with_database_hour: bool = False) -> DataFrame:
        """Read the table over parallel connections, partitioned into id ranges with similar row counts.

        ``with_database_hour`` adds the hour of ``transaction_ts`` as computed by the database.
        """
        num_connections = DATABASE_CONNECTIONS.of(self.spark)
        options = {"fetchsize": "10000", "preferTimestampNTZ": "true", **self.options}
        with self._explained("read"):
            source_df = self.spark.read.jdbc(self.url, self.table, properties=options)
            source_types = {name.lower(): dtype for name, dtype in source_df.dtypes}
            if missing := [
                name for name in FEATURE_TABLE_SCHEMA.names if name not in source_types
            ]:
                raise SchemaError(
                    f"Database table {self.table} lacks {', '.join(missing)}."
                )
            predicates = [
                self._between(low, high)
                for low, high in pairwise([None, *self._borders(num_connections), None])
            ]

        select_list = self._columns(
            "CAST({} AS CHAR(32))"
            if source_types["transaction_ts"] == "timestamp_ntz"
            else "{}"
        )
        output_columns = [
            col(column.name).cast(column.dataType) for column in FEATURE_TABLE_SCHEMA
        ]
        if with_database_hour:
            select_list += f", {self._dialect.hour.format(self._quoted('transaction_ts'))} AS database_hour"
            output_columns.append(
                col("database_hour").cast("int").alias("database_hour")
            )
        query = f"(SELECT {select_list} FROM {self.table}) stored"
        df = self.spark.read.jdbc(
            self.url, query, predicates=predicates, properties=options
        ).coalesce(num_connections)
        return df.withColumn(
            "transaction_ts", _parse_transaction_ts(source_types["transaction_ts"])
        ).select(*output_columns)

    @property
    def _product(self) -> str:
        return self.url.removeprefix("jdbc:").partition(":")[0]

    @property
    def _dialect(self) -> _Dialect:
        return _DIALECTS.get(self._product, _Dialect())

    @property
    def _id(self) -> str:
        return self._quoted("id")

    def _quoted(self, column: str) -> str:
        return f"{self._dialect.quote}{column}{self._dialect.quote}"

    def _columns(self, ts_template: str) -> str:
        """Build the full SELECT list, converting ``transaction_ts`` by substituting it for ``{}`` in ``ts_template``."""
        ts_column = self._quoted("transaction_ts")
        columns = map(self._quoted, FEATURE_TABLE_SCHEMA.names)
        return ", ".join(
            (
                f"{ts_template.format(ts_column)} AS {ts_column}"
                if column == ts_column
                else column
            )
            for column in columns
        )

    @contextmanager
    def _explained(self, action: str) -> Iterator[None]:
        try:
            yield
        except (Py4JJavaError, PySparkException) as error:
            raise DatabaseError(
                f"Cannot {action} {self.table} {'from' if action == 'read' else 'to'} the {self._product} database. "
                "Check its address, the credentials and the table name, and that its JDBC jar is on the class path."
            ) from error

    def _connect(self) -> JavaObject:
        properties = self.spark._jvm.java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        return self.spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )

    def _between(self, low: int | None, high: int | None) -> str:
        """Build a predicate for ids in [low, high). ``None`` leaves an outer range unbounded, so no id is missed."""
        conditions = [
            f"{self._id} {op} {bound}"
            for op, bound in ((">=", low), ("<", high))
            if bound is not None
        ]
        return " AND ".join(conditions) or "1 = 1"

    def _borders(self, num_connections: int) -> list[int]:
        """Compute partition boundaries that balance row counts. Equal-width ranges would be skewed by clustered ids."""
        (full_range,) = self._id_ranges(self.table)
        if full_range.rows == 0:
            return []
        rows_per_partition = min(
            math.ceil(full_range.rows / num_connections),
            DATABASE_RANGE_ROWS.of(self.spark),
        )
        boundaries, cumulative_rows = [], 0
        for bucket in self._histogram(
            full_range, tallest=math.ceil(rows_per_partition / 2)
        ):
            if cumulative_rows >= rows_per_partition * (len(boundaries) + 1):
                boundaries.append(bucket.first)
            cumulative_rows += bucket.rows
        return boundaries

    def _histogram(self, id_range: _IdRange, tallest: int) -> Iterator[_IdRange]:
        """Yield ascending id ranges of at most ``tallest`` rows, counted in the database using the id index."""
        if id_range.rows <= tallest or id_range.first == id_range.last:
            yield id_range
            return
        width = (id_range.last - id_range.first) // _HISTOGRAM_BUCKETS + 1
        edges = range(id_range.first + width, id_range.last + 1, width)
        when_clauses = " ".join(
            f"WHEN {self._id} < {edge} THEN {index}" for index, edge in enumerate(edges)
        )
        grouped_source = (
            f"(SELECT {self._id}, CASE {when_clauses} ELSE {len(edges)} END AS bar FROM {self.table}"
            f" WHERE {self._id} BETWEEN {id_range.first} AND {id_range.last}) bars GROUP BY bar"
        )
        for bucket in self._id_ranges(grouped_source):
            yield from self._histogram(bucket, tallest)

    def _id_ranges(self, source: str) -> list[_IdRange]:
        aggregates = f"MIN({self._id}) AS first_id, MAX({self._id}) AS last_id, COUNT(*) AS row_total"
        query = f"(SELECT {aggregates} FROM {source}) id_ranges"
        ranges = self.spark.read.jdbc(
            self.url, query, properties=dict(self.options)
        ).collect()
        return sorted(_IdRange(*(int(value or 0) for value in row)) for row in ranges)


def _result_set_contains(result_set: JavaObject, name: str) -> bool:
    """Return whether the first column of the result set contains ``name``, ignoring case."""
    with closing(result_set):
        return any(
            result_set.getString(1).lower() == name.lower()
            for _ in iter(result_set.next, False)
        )


def _exists(statement: JavaObject, table: str) -> bool:
    try:
        statement.executeQuery(f"SELECT 1 FROM {table} WHERE 1 = 0").close()
    except Py4JJavaError:
        return False
    return True


def _parse_transaction_ts(source_type: str) -> Column:
    if source_type == "timestamp":
        return col("transaction_ts")
    if source_type == "timestamp_ntz":
        return ntz_to_utc("transaction_ts")
    return timestamp_micros(col("transaction_ts").cast("long"))
