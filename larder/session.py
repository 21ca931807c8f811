"""Where jobs keep the files they make: the cluster's shared checkpoint folder.

Jobs that write intermediate or output folders without being given a path
(for example the ready-made reports that return what they wrote) place them
under the folder the cluster names in ``spark.checkpoint.dir``.  On a cluster
that folder must be shared storage; a job refuses to fall back to a
machine-local folder there.  Only in local mode, and only when the setting is
absent, does it create a private temporary folder and set it.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if needed."""
    sc = spark.sparkContext
    root = sc.getConf().get(_CONF, None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            # getCheckpointDir names a per-application subfolder; keep its parent.
            root = posixpath.dirname(current.rstrip("/"))
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{_CONF} is not set; set it to a folder on shared storage so that "
                "jobs can cut lineage and keep their files where every executor sees them"
            )
        root = tempfile.mkdtemp(prefix="larder-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder for one run."""
    return posixpath.join(checkpoint_root(spark), "larder-runs", f"{name}-{uuid.uuid4().hex}")
