"""Plain Parquet tables with atomic updates.

Every write goes to a new directory and is committed only when Spark creates its ``_SUCCESS`` marker. An
interrupted job therefore leaves the previous state readable, and table parts are never overwritten or deleted.
Each table assumes a single writer at a time.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.types import StructType

from tablecontext.functions.sql_text import identifier, string_literal
from tablecontext.operators.execution import is_single_machine
from tablecontext.operators.joins import join_null_safe
from tablecontext.sources.views import build_merge_on_read_query

_KEY_FILE = "key.json"
# Maps each DataFrame materialized in this thread's innermost ``temporary_tables`` block to its path.
_temp_paths: ContextVar[dict[DataFrame, str]] = ContextVar("temporary")


def new_scratch_path(spark: SparkSession) -> str:
    """A new path under ``spark.checkpoint.dir``, the folder that all machines of a cluster share.

    A single machine may leave that unset, and then works in the session's warehouse folder.
    """
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir and not is_single_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"{(shared_dir or spark.conf.get('spark.sql.warehouse.dir')).rstrip('/')}/tablecontext-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Compute a frame once into the shared folder, where it outlives the executors that made it."""
    path = new_scratch_path(frame.sparkSession)
    frame.write.parquet(path)
    materialized_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    _temp_paths.get({})[materialized_df] = path
    return materialized_df


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete only the directories that ``materialize`` created within the block.

    Yields ``keep_only(df)``, which immediately deletes the block's other tables and retains ``df`` after exit,
    transferring ownership to any enclosing block. If the block raises, its tables are left for debugging.
    """
    paths, retained_df = {}, None

    def keep_only(df: DataFrame | None) -> DataFrame | None:
        nonlocal retained_df
        if df is not None and df not in paths:
            raise ValueError(
                "only a table that was materialized in this block can be kept"
            )
        retained_df = df
        for other_df in paths.keys() - {df}:
            fs, hadoop_path = _resolve_hadoop_path(
                other_df.sparkSession, paths.pop(other_df)
            )
            fs.delete(hadoop_path, True)
        return df

    token = _temp_paths.set(paths)
    try:
        yield keep_only
    finally:
        _temp_paths.reset(token)
    keep_only(retained_df)
    _temp_paths.get({}).update(paths)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, supporting any URI scheme Spark can read."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def _read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _union_by_name(first: DataFrame, second: DataFrame) -> DataFrame:
    return first.unionByName(second, allowMissingColumns=True)


class _Part(NamedTuple):
    """A committed directory containing the result of writes ``first`` through ``last``."""

    first: int
    last: int
    path: str


class _PartDirectory:
    """A directory of parts, each named ``<first>-<last>-<attempt>``.

    Each part's schema is stored in a sidecar file, because Parquet files do not record partition column
    types and an empty partitioned write produces no data files.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self._partition_by = list(partition_by)

    def exists(self) -> bool:
        return bool(self._parts())

    def _parts(self, first: int | str = "*", last: int | str = "*") -> list[_Part]:
        fs, pattern = _resolve_hadoop_path(
            self.spark, f"{self.path}/{first}-{last}-*/_SUCCESS"
        )
        parts = []
        for marker in fs.globStatus(pattern) or []:
            name = marker.getPath().getParent().getName()
            parts.append(_Part(*map(int, name.split("-")[:2]), f"{self.path}/{name}"))
        return sorted(parts)

    def _write(self, df: DataFrame, first: int, last: int) -> _Part:
        part = _Part(first, last, f"{self.path}/{first}-{last}-{uuid.uuid4().hex[:12]}")
        _write_text(self.spark, f"{part.path}.schema.json", df.schema.json())
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(part.path, partitionBy=self._partition_by or None)
        return part

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        if not parts:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self.spark.read.schema(self._schema(parts[-1])).parquet(
            *[part.path for part in parts]
        )

    def _schema(self, part: _Part) -> StructType:
        return StructType.fromJson(
            json.loads(_read_text(self.spark, f"{part.path}.schema.json"))
        )


class BatchTable(_PartDirectory):
    """An append-only table with idempotent writes: each batch id is stored once, even if a stream replays it."""

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it is already committed, and return it as read from storage."""
        existing_parts = self._parts(first=batch_id)
        if existing_parts:
            # A replayed batch must still be evaluated, or the stream would not commit its state.
            df.write.format("noop").mode("append").save()
        return self._scan(existing_parts or [self._write(df, batch_id, batch_id)])

    def read(self) -> DataFrame:
        return self._scan(self._parts())


class KeyedTable(_PartDirectory):
    """A merge-on-read table in which the latest write for a key replaces all earlier rows with that key.

    An upsert writes only the incoming rows, and readers merge them with older parts. Above ``MAX_PARTS``, the
    newest parts are compacted to keep reads cheap. A large older part is not rewritten until the newer parts
    reach half its size.
    """

    MAX_PARTS = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        on_change: Callable[["KeyedTable"], None] = lambda _table: None,
    ):
        super().__init__(spark, path, partition_by)
        self.key = list(key)
        self._on_change = on_change
        self._known_live: list[_Part] = []

    def exists(self) -> bool:
        return bool(self._live_parts())

    def create_if_absent(self, df: DataFrame) -> None:
        if not self.exists():
            self.upsert(df)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Insert or replace rows by key, and return the written rows as read from storage."""
        live_parts = self._live_parts()
        if not live_parts:
            _write_text(self.spark, f"{self.path}/{_KEY_FILE}", json.dumps(self.key))
        sequence_number = live_parts[-1].last + 1 if live_parts else 0
        new_part = self._write(df, sequence_number, sequence_number)
        if len(live_parts) >= self.MAX_PARTS:
            self._merge_newest([*live_parts, new_part])
        self._on_change(self)
        return self._scan([new_part])

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self._overlay(self._live_parts())

    def superseded_paths(self) -> list[str]:
        """List the directories that new reads no longer use, for a retention policy to remove."""
        live_parts = self._live_parts()
        return [part.path for part in self._parts() if part not in live_parts]

    def as_query(self) -> str:
        """Return SQL for the current snapshot, skipping empty partitioned parts as they have no data files."""
        live_parts = self._live_parts()
        readable_parts = []
        for part in live_parts:
            fs, hadoop_path = _resolve_hadoop_path(self.spark, part.path)
            if len(fs.listStatus(hadoop_path)) > 1:
                readable_parts.append(
                    (fs.makeQualified(hadoop_path).toString(), self._schema(part).names)
                )
        return build_merge_on_read_query(
            self._schema(live_parts[-1]), self.key, readable_parts
        )

    def _live_parts(self) -> list[_Part]:
        """Return the parts that are not superseded. After one full listing, only newer writes are looked up."""
        parts = list(self._known_live or self._parts())
        while self._known_live and (
            new_parts := self._parts(last=max(part.last for part in parts) + 1)
        ):
            parts += new_parts
        live_parts = []
        for part in sorted(parts, key=lambda part: (part.first, -part.last)):
            if not live_parts or part.first > live_parts[-1].last:
                live_parts.append(part)
        self._known_live = live_parts
        return live_parts

    def _overlay(self, parts: Sequence[_Part]) -> DataFrame:
        """Merge parts by key. The oldest is usually the largest, so it is anti-joined rather than ranked."""
        base_df = self._scan(parts[:1])
        if len(parts) == 1:
            return base_df
        updates_df = reduce(
            _union_by_name,
            [self._scan([p]).withColumn("_part", lit(p.last)) for p in parts[1:]],
        )
        if len(parts) > 2:
            recency_rank = rank().over(
                Window.partitionBy(*self.key).orderBy(desc("_part"))
            )
            updates_df = updates_df.withColumn("_recency", recency_rank).filter(
                "_recency = 1"
            )
        unchanged_df = join_null_safe(
            base_df, updates_df.select(*self.key), self.key, "left_anti"
        )
        return _union_by_name(unchanged_df, updates_df.drop("_part", "_recency"))

    def _merge_newest(self, parts: Sequence[_Part]) -> None:
        resolved_paths = [_resolve_hadoop_path(self.spark, part.path) for part in parts]
        sizes = [
            fs.getContentSummary(hadoop_path).getLength()
            for fs, hadoop_path in resolved_paths
        ]
        start = len(parts) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        self._write(self._overlay(parts[start:]), parts[start].first, parts[-1].last)


class Store:
    """The root directory for job tables, streaming checkpoints and progress markers.

    ``root`` defaults to a new directory under ``spark.checkpoint.dir``. Pass an existing path to resume
    an earlier run. Once the store has a SQL namespace, each keyed table is exposed there as a view of the
    same name, which is refreshed on every write.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_path(spark)).rstrip("/")
        self.namespace = (
            "tablecontext_" + hashlib.sha256(self.root.encode()).hexdigest()[:12]
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def keyed_table(
        self, name: str, key: Sequence[str], partition_by: Sequence[str] = ()
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, self.path(name), key, partition_by, self._update_view
        )

    def batch_table(self, name: str, partition_by: Sequence[str] = ()) -> BatchTable:
        return BatchTable(self.spark, self.path(name), partition_by)

    def create_namespace(self) -> str:
        """Create the store's SQL schema and table views if the schema does not exist, and return its name."""
        if not self.spark.catalog.databaseExists(self.namespace):
            self.expose_tables()
        return self.namespace

    def expose_tables(self) -> str:
        """Like ``create_namespace``, but always refresh the views to include writes made through another catalog."""
        fs, hadoop_path = _resolve_hadoop_path(self.spark, self.path("catalog"))
        catalog_uri = fs.makeQualified(hadoop_path).toString()
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.namespace} LOCATION {string_literal(catalog_uri)}"
        )
        for key_file in (
            fs.globStatus(
                _resolve_hadoop_path(self.spark, self.path(f"*/{_KEY_FILE}"))[1]
            )
            or []
        ):
            name = key_file.getPath().getParent().getName()
            if self.keyed_table(name, ()).exists():
                key = json.loads(_read_text(self.spark, key_file.getPath().toString()))
                self._update_view(self.keyed_table(name, key))
        return self.namespace

    def _update_view(self, table: KeyedTable) -> None:
        """Refresh the table's view. Tables in subdirectories hold internal job state and have no view."""
        name = table.path.removeprefix(f"{self.root}/")
        if "/" not in name and self.spark.catalog.databaseExists(self.namespace):
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.namespace}.{identifier(name)} AS {table.as_query()}"
            )

    def mark(self, step: str) -> None:
        """Record that a step has finished."""
        fs, marker = _resolve_hadoop_path(self.spark, self.path(f"progress/{step}"))
        fs.createNewFile(marker)

    def is_marked(self, step: str) -> bool:
        return path_exists(self.spark, self.path(f"progress/{step}"))
