"""Relational database tables accessed over JDBC. The caller supplies the URL and any credentials."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from tickloom.functions.clock import utc_epoch_day
from tickloom.schemas import (
    BAR_KEY,
    BAR_REVISION_SCHEMA,
    LONG,
    RATIO_KEY,
    RATIO_REVISION_SCHEMA,
    STRING,
    build_schema,
)
from tickloom.session import is_local_mode
from tickloom.sources.logs import KeyedTable
from tickloom.sources.tables import create_empty_df

SETTINGS_PREFIX = "spark.tickloom.database."

# Spark maps strings to an unbounded text type. Derby cannot compare CLOBs, so use its widest VARCHAR instead.
_DERBY_TEXT = "VARCHAR(32672)"


@dataclass(frozen=True)
class Database:
    """Connection settings for a database with ANSI identifier quoting, such as PostgreSQL or Derby.

    `options` are JDBC properties, such as user and password. `connections` limits the number of concurrent tasks.
    """

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database | None":
        """The database named by `spark.tickloom.database.url`, if any, with its sibling settings as options."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        return cls(spark, options.pop("url"), options) if "url" in options else None

    @classmethod
    def in_memory(cls, spark: SparkSession) -> "Database":
        """Create an in-memory Derby database for testing, visible only to this JVM and lost when the session ends."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        return cls(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

    def bar_tables(self, products: Sequence[str]) -> dict[str, KeyedTable]:
        """Return a table of bar revisions for each product."""
        return {
            product: KeyedTable(
                DatabaseTable(
                    self, f"bars-{product}", BAR_REVISION_SCHEMA, "start_time"
                ),
                BAR_KEY,
            )
            for product in products
        }

    def ratio_table(self) -> KeyedTable:
        """Return the table of stored ratios."""
        return KeyedTable(
            DatabaseTable(self, "ratios", RATIO_REVISION_SCHEMA, "time"), RATIO_KEY
        )

    def has_table(self, name: str) -> bool:
        """Return whether a table with this exact name exists in the connection's schema."""
        with self._connect() as connection:
            result_set = connection.getMetaData().getTables(
                None, connection.getSchema(), name, None
            )
            while result_set.next():
                if result_set.getString("TABLE_NAME") == name:
                    return True
        return False

    def execute(self, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    @contextmanager
    def _connect(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection


@dataclass(frozen=True)
class DatabaseTable:
    """A table of time series by `product_id`, indexed to look up the latest rows without a full scan.

    The indexes use two derived columns: `day`, the `utc_epoch_day` of the `dated_by` column, and `product_key`, a hash
    of the product ID. The hash keeps index entries short and distinguishes IDs that compare equal when space-padded.
    """

    database: Database
    name: str
    schema: StructType
    dated_by: str

    def append(self, df: DataFrame) -> None:
        self._create_if_missing()
        self._insert(df)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert rows by key. The key includes the product.

        Tasks write to a staging table, which is then merged in a single transaction. Readers never see a partial
        upsert, and retrying a task that already committed does not create duplicates.
        """
        staging = replace(self, name=f"staging_{uuid.uuid4().hex}")
        source, target = staging._relation, self._relation
        columns = ", ".join(
            map(_quote_identifier, [*self.schema.names, "day", "product_key"])
        )
        merge_condition = " AND ".join(
            f"{source}.{key} = {target}.{key}"
            for key in map(_quote_identifier, ["product_key", *keys])
        )
        self._create_if_missing()
        staging._insert(df.limit(0))
        try:
            staging._insert(df)
            self.database.execute(
                staging._index(
                    "product_key", *(key for key in keys if key != "product_id")
                ),
                f"DELETE FROM {target} WHERE EXISTS (SELECT 1 FROM {source} WHERE {merge_condition})",
                f"INSERT INTO {target} ({columns}) SELECT DISTINCT {columns} FROM {source}",
            )
        finally:
            self.database.execute(f"DROP TABLE {source}")

    def read(self) -> DataFrame:
        if not self.database.has_table(self.name):
            return create_empty_df(self.database.spark, self.schema)
        min_day, max_day = self._load(
            f'(SELECT MIN("day") AS a, MAX("day") AS b FROM {self._relation}) bounds'
        ).first()
        bounds = {
            "lowerBound": min_day or 0,
            "upperBound": max_day or 0,
            "numPartitions": self.database.connections,
        }
        return self._load(self._relation, partitionColumn="day", **bounds).select(
            *self.schema.names
        )

    def read_recent(
        self, num_timestamps: int, since_day: int | None = None
    ) -> DataFrame:
        time_col = _quote_identifier(self.dated_by)
        table = self._relation
        since_filter = "1 = 0" if since_day is None else f'"day" >= {since_day:d}'
        since_sql = f"SELECT * FROM {table} WHERE {since_filter}"
        timestamps_sql = f"""
            SELECT DISTINCT "day", {time_col} FROM {table} WHERE NOT ({since_filter})
            ORDER BY "day" DESC, {time_col} DESC FETCH FIRST {num_timestamps:d} ROWS ONLY"""
        lookback_sql = f'SELECT t.* FROM ({timestamps_sql}) n JOIN {table} t ON t."day" = n."day" AND t.{time_col} = n.{time_col}'
        return self._select(
            f"{since_sql} UNION ALL {lookback_sql}" if num_timestamps else since_sql,
            self.schema,
        )

    def newest(self, limit: int, *tie_breakers: str) -> DataFrame:
        """Return the latest `limit` rows by time, then by `tie_breakers`. The limit is pushed down to the database."""
        order_by = ", ".join(
            f"{_quote_identifier(name)} DESC"
            for name in ("day", self.dated_by, *tie_breakers)
        )
        statement = f"SELECT * FROM {self._relation} ORDER BY {order_by} FETCH FIRST {limit:d} ROWS ONLY"
        return self._select(statement, self.schema)

    def newest_per_product(self, num_timestamps: int) -> DataFrame:
        """Query the rows at each product's latest `num_timestamps` timestamps, with its row count as `stored_rows`.

        Not every database supports window functions, so the cutoff steps back through the index timestamp by timestamp.
        """
        time_col = _quote_identifier(self.dated_by)
        table = self._relation
        product_cols = '"product_key", "product_id"'
        join_condition = (
            't."product_key" = p."product_key" AND t."product_id" = p."product_id"'
        )
        cutoffs_sql = f"SELECT {product_cols}, COUNT(*) AS total, MAX({time_col}) AS cutoff FROM {table} GROUP BY {product_cols}"
        for _ in range(num_timestamps - 1):
            prev_time_sql = f"SELECT MAX(t.{time_col}) FROM {table} t WHERE {join_condition} AND t.{time_col} < p.cutoff"
            cutoffs_sql = f"SELECT DISTINCT {product_cols}, total, COALESCE(({prev_time_sql}), cutoff) AS cutoff FROM ({cutoffs_sql}) p"
        statement = f"""
            SELECT t.*, CAST(p.total AS BIGINT) AS "stored_rows"
            FROM ({cutoffs_sql}) p LEFT JOIN {table} t ON {join_condition} AND t.{time_col} >= p.cutoff"""
        return self._select(statement, build_schema(self.schema, stored_rows=LONG))

    @property
    def _relation(self) -> str:
        return _quote_identifier(self.name)

    def _create_if_missing(self) -> None:
        if not self.database.has_table(self.name):
            self._insert(create_empty_df(self.database.spark, self.schema))
            self.database.execute(
                self._index("day", self.dated_by),
                self._index("product_key", self.dated_by),
            )

    def _index(self, *columns: str) -> str:
        descending_cols = ", ".join(
            f"{_quote_identifier(name)} DESC" for name in columns
        )
        return f"CREATE INDEX index_{uuid.uuid4().hex} ON {self._relation} ({descending_cols})"

    def _insert(self, df: DataFrame) -> None:
        index_cols = [
            utc_epoch_day(self.dated_by).alias("day"),
            xxhash64("product_id").alias("product_key"),
        ]
        writer = (
            df.select(*self.schema.names, *index_cols)
            .write.format("jdbc")
            .options(**self._options(self._relation))
        )
        if self.database.url.startswith("jdbc:derby:"):
            column_types = [
                f"{column.name} {_DERBY_TEXT}"
                for column in self.schema
                if column.dataType == STRING
            ]
            writer = writer.option("createTableColumnTypes", ", ".join(column_types))
        writer.save(mode="append", numPartitions=self.database.connections)

    def _select(self, statement: str, schema: StructType) -> DataFrame:
        if not self.database.has_table(self.name):
            return create_empty_df(self.database.spark, schema)
        # Disable predicate pushdown: some databases would apply an outer filter before the subquery's limit.
        return self._load(f"({statement}) selected", pushDownPredicate="false").select(
            *schema.names
        )

    def _load(self, relation: str, **options: str | int) -> DataFrame:
        return (
            self.database.spark.read.format("jdbc")
            .options(**self._options(relation), **options)
            .load()
        )

    def _options(self, relation: str) -> dict[str, str]:
        default_options = {"batchsize": "10000", "fetchsize": "10000"}
        return {
            **default_options,
            **self.database.options,
            "url": self.database.url,
            "dbtable": relation,
        }


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
