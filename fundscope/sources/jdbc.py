"""Tables in a SQL database over JDBC.

Connection settings (URL, user, password, driver) come from the caller or the session; nothing
is stored in code. Spark's JDBC writer opens one connection per task and writes in batches;
reads are split over ranges of a whole-number column.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ..schemas import LENGTH_LIMITS
from ..session import scratch_path

URL_CONF = "spark.fundscope.jdbc.url"
DRIVER_CONF = "spark.fundscope.jdbc.driver"

# In-process database for local sessions: Derby's in-memory engine ships with Spark.
DERBY_MEMORY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"

#: Length of text columns without a declared limit, and the longest that is declared at all.
DEFAULT_LENGTH = 255
MAX_LENGTH = 32_000


def derby_memory_url(name: str) -> str:
    """URL of an in-memory Derby database inside this process."""
    return f"jdbc:derby:memory:{name};create=true"


def connection(spark: SparkSession, url: str | None = None,
               properties: dict[str, str] | None = None, local_name: str = "fundscope"
               ) -> tuple[str, dict[str, str]]:
    """(url, properties) of the database to use: the caller's, else the session's.

    A local session without either gets an in-process database named ``local_name``. A cluster
    has to name one, as its executors can't see a database inside the driver's process."""
    props = dict(properties or {})
    url = url or spark.conf.get(URL_CONF, None)
    if url is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"name a database: pass url or set {URL_CONF}")
        url = derby_memory_url(local_name)
        props.setdefault("driver", DERBY_MEMORY_DRIVER)
    driver = spark.conf.get(DRIVER_CONF, None)
    if driver:
        props.setdefault("driver", driver)
    return url, props


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                mode: str = "overwrite", batchsize: int = 10_000,
                column_types: str | None = None) -> None:
    """Write ``df`` to ``table``; ``overwrite`` replaces the table and its rows.

    ``column_types`` declares types of a table that is created (``name VARCHAR(10), ...``)."""
    def write(rows: DataFrame, mode: str) -> None:
        writer = rows.write.option("batchsize", batchsize)
        if column_types and mode != "append":
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(url, table, mode=mode, properties=dict(properties or {}))

    texts = [f.name for f in df.schema if isinstance(f.dataType, StringType)]
    if not url.startswith("jdbc:derby:") or not texts:
        write(df, mode)
        return
    # Derby takes no NULL for a VARCHAR column from Spark's writer, which sends it as a CLOB. A
    # column left out of an insert is NULL, so rows are written by which texts they lack.
    if mode != "append":
        write(df.limit(0), mode)
    missing = [F.col(f"`{c}`").isNull() for c in texts]
    for lacks in df.select(*[m.alias(str(k)) for k, m in enumerate(missing)]).distinct().collect():
        here = reduce(Column.__and__, [m == lack for m, lack in zip(missing, lacks)])
        write(df.where(here).drop(*[c for c, lack in zip(texts, lacks) if lack]), "append")


def read_table(spark: SparkSession, url: str, table: str,
               properties: dict[str, str] | None = None, split_by: str | None = None,
               partitions: int = 8) -> DataFrame:
    """Read a database table; ``split_by``, a whole-number column, gives parallel range reads."""
    props = dict(properties or {})
    if split_by is None:
        return spark.read.jdbc(url, table, properties=props)
    quoted = (spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
              .quoteIdentifier(split_by))
    low, high = (spark.read.format("jdbc").options(url=url, **props)
                 .option("query", f"SELECT min({quoted}) AS a, max({quoted}) AS b FROM {table}")
                 .load().first())
    if low is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=split_by, lowerBound=low, upperBound=high + 1,
                           numPartitions=partitions, properties=props)


@dataclass
class DatabaseStore:
    """The loads' tables in a SQL database, with the interface of
    :class:`fundscope.sources.storage.TableStore`.

    Numbers keep their types. Text columns have the declared lengths, or more where a value
    needs it, so no value is cut or refused. Rows are computed once, into the shared checkpoint
    folder, before the database is touched."""
    spark: SparkSession
    url: str
    properties: dict[str, str] = field(default_factory=dict)
    partitions: int = 8

    def _columns(self, name: str) -> StructType | None:
        """The table's columns, or None if it can't be read because it doesn't exist."""
        try:
            return self.spark.read.jdbc(self.url, name, properties=self.properties).schema
        except PySparkException:
            return None
        except Exception as e:  # a database's own error about the missing table
            if "SQL" in str(e):
                return None
            raise

    def _types(self, name: str, schema: StructType, longest: dict[str, int]) -> str:
        lengths = {f.name: max(LENGTH_LIMITS.get((name, f.name), DEFAULT_LENGTH),
                               longest.get(f.name, 0))
                   for f in schema if isinstance(f.dataType, StringType)}
        return ", ".join(f"`{c}` VARCHAR({n})" for c, n in lengths.items() if n <= MAX_LENGTH)

    def _staged(self, df: DataFrame) -> tuple[DataFrame, int, dict[str, int]]:
        """(stored rows, their number, the longest value of each text column)."""
        path = scratch_path(self.spark, "database")
        df.write.parquet(path)
        rows = self.spark.read.schema(df.schema).parquet(path)
        texts = [f.name for f in df.schema if isinstance(f.dataType, StringType)]
        found = rows.agg(F.count("*"), *[F.max(F.length(F.col(f"`{c}`"))) for c in texts]).first()
        return rows, found[0], {c: n or 0 for c, n in zip(texts, found[1:])}

    def create(self, name: str, schema: StructType) -> bool:
        """Create an empty table if there is none; existing rows stay."""
        if self._columns(name) is not None:
            return False
        write_table(self.spark.createDataFrame([], schema), self.url, name, self.properties,
                    "ignore", column_types=self._types(name, schema, {}))
        return True

    def replace(self, df: DataFrame, name: str, allow_empty: bool = False
                ) -> tuple[int, str | None]:
        """Make ``df`` the table's content; an empty result keeps the old table unless
        ``allow_empty``. Returns the number of rows and the table's name."""
        rows, n, longest = self._staged(df)
        if n == 0 and not allow_empty:
            return 0, None
        write_table(rows.coalesce(self.partitions), self.url, name, self.properties,
                    column_types=self._types(name, df.schema, longest))
        return n, name

    def append(self, df: DataFrame, name: str) -> tuple[int, DataFrame | None]:
        """Add ``df``'s rows to the table. Returns their number and the rows themselves."""
        rows, n, longest = self._staged(df)
        if n == 0:
            return 0, None
        columns = self._columns(name)
        declared = {f.name: int(kind[8:-1]) for f in columns or []
                    if (kind := f.metadata.get("__CHAR_VARCHAR_TYPE_STRING", "")).startswith(
                        "varchar(")}
        if columns is None or any(longest[c] > size for c, size in declared.items()
                                  if c in longest):
            stored = self.read(name, df.schema) if columns is not None else df.limit(0)
            self.replace(stored.select(*df.columns).unionByName(rows), name)
        else:
            write_table(rows.coalesce(self.partitions), self.url, name, self.properties, "append")
        return n, rows

    def read(self, name: str, schema: StructType | None = None,
             columns: list[str] | None = None) -> DataFrame:
        """The table's rows; tables with an ``id`` number are read in parallel."""
        found = self._columns(name)
        if found is None:
            if schema is None:
                raise FileNotFoundError(f"no table {name!r} in the database")
            df = self.spark.createDataFrame([], schema)
        else:
            numbered = any(f.name == "id" and f.dataType.typeName() == "long" for f in found)
            df = read_table(self.spark, self.url, name, self.properties,
                            "id" if numbered else None, self.partitions)
        return df.select(*columns) if columns else df

    def load(self, written: str | DataFrame) -> DataFrame:
        """The rows that :meth:`replace` or :meth:`append` reported as written."""
        return self.read(written) if isinstance(written, str) else written


def round_trip_report(spark: SparkSession, frames: dict[str, DataFrame], url: str,
                      properties: dict[str, str] | None = None) -> DataFrame:
    """Replace each named table with its frame, read it back and compare.

    Returns table_name, rows_published, rows_read_back and rows_differing (rows in one
    side and not the other, counted as multisets)."""
    store = DatabaseStore(spark, url, dict(properties or {}))
    out = []
    for name, df in frames.items():
        published, _ = store.replace(df, name, allow_empty=True)
        back = store.read(name).select(*df.columns)
        signed = df.withColumn("_n", F.lit(1)).unionByName(back.withColumn("_n", F.lit(-1)))
        counts = signed.groupBy(*df.columns).agg(F.sum("_n").alias("n"))
        differing = counts.agg(F.coalesce(F.sum(F.abs("n")), F.lit(0))).first()[0]
        out.append((name, published, back.count(), differing))
    return spark.createDataFrame(
        out, "table_name string, rows_published bigint, rows_read_back bigint, "
             "rows_differing bigint")
