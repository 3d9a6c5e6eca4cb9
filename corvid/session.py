"""Session defaults and the shared work folder that jobs write to."""

from __future__ import annotations

import hashlib
import tempfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for text timestamps, adaptive
# execution for join choice, partition coalescing and skew splitting.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "corvid", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the package defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Jobs keep their written tables, rank vectors and streaming checkpoints
    below it, and ``DataFrame.checkpoint()`` writes there. When the setting
    is absent and Spark runs in local mode, a fresh temporary folder is
    used; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if not root:
        root = current
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="corvid-")
    if not current:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


@cache
def _code_digest() -> str:
    """A digest of all modules of this package."""
    modules = sorted(Path(__file__).parent.rglob("*.py"))
    return hashlib.sha1(b"".join(m.read_bytes() for m in modules)).hexdigest()


def job_dir(spark: SparkSession, job: str, source: str, inputs: tuple[str, ...] = ()) -> str:
    """A stable folder for ``job`` run over the tables at ``source``.

    The same inputs map to the same folder, so a rerun overwrites its own
    output and a stopped streaming job resumes from its own checkpoint.
    With ``inputs`` (paths of the input tables) the folder also depends on
    their files, so a folder's finished output always belongs to the
    current version of those tables. It always depends on the code of this
    package, so a new version never reads what an older one computed.
    """
    from corvid.sources.fs import fingerprint

    key = f"{_code_digest()}:{source.rstrip('/')}:" + "||".join(fingerprint(spark, p) for p in inputs)
    digest = hashlib.sha1(key.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/corvid/{job}/{digest}"
