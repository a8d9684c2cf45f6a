"""Session setup, shared scratch space and concurrent Spark jobs."""

import io
import tempfile
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from datetime import UTC, datetime
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from siftwell.sources.folders import Folder, ScratchFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A job runs many small, similar query plans. These three settings reduce the fixed overhead per plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.icu.caseMappings.enabled": "false",
}

_scoped_scratch: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scoped_scratch", default=None
)
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def build_session() -> SparkSession:
    """Build the CLI session. The master, resource settings and shared folder come from ``spark-submit``."""
    return (
        SparkSession.builder.appName("siftwell")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def clone_session(spark: SparkSession, overrides: Mapping[str, object]) -> SparkSession:
    """Clone a session with config overrides, so one job can change settings without affecting others."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in (spark.conf.getAll | dict(overrides)).items():
        # A session reused through getOrCreate also lists static configs, which cannot be set at runtime.
        if initial_conf.get(key) != value and (
            session.conf.isModifiable(key) or not key.startswith("spark.")
        ):
            session.conf.set(key, value)
    return session


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime. This is the default reference time for jobs."""
    return datetime.now(UTC).replace(tzinfo=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    fallback = ScratchFolder(spark, Path(tempfile.gettempdir()).as_uri())
    sc.setCheckpointDir(fallback.uri)
    fallback.remove_at_exit()
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession) -> str:
    """Create an empty subfolder of the shared folder and return its URI. It is deleted on application exit."""
    scratch = ScratchFolder(spark, get_shared_folder(spark))
    scratch.create()
    scratch.remove_at_exit()
    return scratch.uri


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to Parquet in the shared folder and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics. The files
    are deleted when the enclosing ``scratch_scope`` exits, or on application exit if there is no scope.
    """
    scratch = ScratchFolder(rows.sparkSession, get_shared_folder(rows.sparkSession))
    if (scope := _scoped_scratch.get()) is not None:
        scope.append(scratch)
    materialized_df = _checkpoint_to_parquet(rows, scratch)
    if scope is None:
        scratch.remove_at_exit()
    return materialized_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized in the block on exit, so long-running jobs do not accumulate scratch files."""
    scratch_folders: list[ScratchFolder] = []
    token = _scoped_scratch.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for scratch in scratch_folders:
            scratch.remove()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint a DataFrame like ``materialize``, but delete its files when the block exits."""
    scratch = ScratchFolder(rows.sparkSession, get_shared_folder(rows.sparkSession))
    try:
        yield _checkpoint_to_parquet(rows, scratch)
    finally:
        scratch.remove()


def _checkpoint_to_parquet(rows: DataFrame, scratch: ScratchFolder) -> DataFrame:
    scratch.write(rows)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch.uri)


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once, unless it was already supplied as a ``--py-files`` archive."""
    package_dir = Path(__file__).parent
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = create_work_folder(spark)
    spark.sparkContext.addPyFile(
        Folder(spark, folder).write_file(f"{Path(folder).name}.zip", buffer.getvalue())
    )
    _contexts_with_library.add(spark.sparkContext)


def run_in_parallel[T](spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
