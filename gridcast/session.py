"""Session settings every job relies on, and the shared folder for written layers."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

LOCAL_ZONE = "Europe/London"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the session clock to UTC.

    Instants are stored as UTC and wall-clock columns are derived with explicit
    zone conversions; casting between instant and wall-clock types reads the
    session zone, so it must be UTC before any plan is built.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ship_package()
    return spark


def ship_package() -> None:
    """Send this package's code with the Python functions that grouped pandas tasks run,
    so workers need not have it installed."""
    import gridcast
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(gridcast)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder. Only when the session names none (a local
    session, as in tests) is a fresh folder made and set as the checkpoint folder."""
    sc = spark.sparkContext
    found = checkpoint_dir(spark)
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return found.rstrip("/")
    if not sc.master.startswith("local[") and sc.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridcast-"))
    return sc.getCheckpointDir().rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint folder now and continue from the written copy."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed Parquet table `name` from `folder`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def source_state(spark: SparkSession, folder: str, names: list[str]) -> str:
    """A digest of the files of landed tables: their paths, sizes and times of change."""
    seen = hashlib.sha1()
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        if fs.exists(path):
            files = fs.listFiles(path, True)
            found = []
            while files.hasNext():
                f = files.next()
                found.append(f"{f.getPath()}|{f.getLen()}|{f.getModificationTime()}")
            seen.update("\n".join(sorted(found)).encode())
    return seen.hexdigest()


def layer_folder(spark: SparkSession, scope: str) -> str:
    """This application's folder of derived tables for `scope` (a source folder)."""
    app = spark.sparkContext.applicationId
    tag = hashlib.sha1(f"{app}|{scope}".encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/gridcast-layers/{tag}"


# Written layers of this process, by (application, scope, name).
_LAYERS: dict[tuple[str, str, str], DataFrame] = {}


def written_layer(spark: SparkSession, scope: str, name: str, write) -> DataFrame:
    """Like `layer`, for tables a job writes itself: `write(path)` runs once per
    application and the table is read back from `path`."""
    key = (spark.sparkContext.applicationId, scope, name)
    if key not in _LAYERS:
        path = f"{layer_folder(spark, scope)}/{name}"
        write(path)
        _LAYERS[key] = spark.read.parquet(path)
    return _LAYERS[key]


def layer(spark: SparkSession, scope: str, name: str, build) -> DataFrame:
    """The layer `name` of `scope`, written once per application as Parquet in the shared
    folder and read back.

    Later plans start from the written files, so their lineage stays short, a lost
    executor recomputes nothing upstream of the layer, and every job of the run
    shares one computation of it.
    """
    key = (spark.sparkContext.applicationId, scope, name)
    if key not in _LAYERS:
        path = f"{layer_folder(spark, scope)}/{name}"
        build().write.mode("overwrite").parquet(path)
        _LAYERS[key] = spark.read.parquet(path)
    return _LAYERS[key]
