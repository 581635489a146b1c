"""Session set-up and shared scratch storage.

Every job in this package runs on whatever ``SparkSession`` the caller hands
in.  Two things are settled here:

* Time.  The landed data holds UTC instants and the jobs speak of "UTC dates"
  and "UTC hours", so :func:`use_utc` pins ``spark.sql.session.timeZone``.
* Storage.  Jobs that write intermediate tables, stream checkpoints or sink
  folders put them under the cluster's shared checkpoint folder
  (``spark.checkpoint.dir``), never under a machine-local temporary folder.
  Only when no such folder is configured (a laptop or a test run) does
  :func:`shared_root` create one.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app_name: str = "flowkit", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Interpret and print timestamps in UTC for this session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Reads the setting from the session.  If it is unset, a local session gets a
    new folder; on a cluster that is an error, since each executor would write to
    its own disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="flowkit-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing path under the shared folder for one run."""
    return f"{shared_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme so Python's own file calls can use the path."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def with_scheme(spark: SparkSession, path: str) -> str:
    """The path with the scheme of the session's default file system, unless it names one itself."""
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", path):
        return path
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") or "file:///"
    return f"file:{path}" if default.startswith("file:") else f"{default.rstrip('/')}/{path.lstrip('/')}"


def unique_name(prefix: str) -> str:
    """A catalog-safe name that does not clash with other runs in the session."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, as ``--py-files`` would.

    Needed only by jobs that run Python on the executors (the per-key file
    writer, Python UDFs).  The package is zipped once per application into
    the shared folder and handed to ``addPyFile``.  When the shared folder is
    not a mounted file system (HDFS, object storage), nothing is shipped and
    the package must be installed on the executors.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = local_path(shared_root(spark))
    if not os.path.isdir(folder):
        _SHIPPED.add(app)
        return
    target = os.path.join(folder, f"flowkit-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for base, _dirs, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Use ``n`` shuffle partitions inside the block, then restore the setting.

    A streaming query takes its number of state partitions from this setting
    when it first starts, and its checkpoint keeps it for good; size it for
    the stream's state, not for the session's batch jobs.
    """
    if n is None:
        yield
        return
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
