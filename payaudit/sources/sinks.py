"""Parquet output that keeps the earlier version until the new one is complete."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)


def overwrite_parquet(df: DataFrame, path: str) -> None:
    """Put ``df`` at ``path`` as Parquet in place of what is there now.

    The rows are first written to a new folder beside ``path``, which takes its
    place only when the write has succeeded: a malformed record or a lost
    cluster leaves the earlier version as it was. That version is then kept
    beside ``path`` as ``.<name>-replaced-<id>``, a name that Spark's readers skip;
    how long to keep it is up to the caller.

    An empty ``df`` gives a readable dataset without rows. Part files follow
    ``df``'s partitions, so sorted rows stay sorted in the order of file names.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    mark = uuid.uuid4().hex
    beside = f"{parent}/.{name}" if parent or path.startswith("/") else f".{name}"
    written, replaced = f"{beside}-written-{mark}", f"{beside}-replaced-{mark}"
    df.write.parquet(written)

    session = df.sparkSession
    new, old, target = (session._jvm.org.apache.hadoop.fs.Path(p) for p in (written, replaced, path))
    files = target.getFileSystem(session._jsparkSession.sessionState().newHadoopConf())
    earlier = files.exists(target)
    if earlier and not files.rename(target, old):
        raise OSError(f"the earlier version at '{path}' could not be set aside")
    moved = False
    try:
        moved = files.rename(new, target)
    finally:
        if earlier and not moved:
            files.rename(old, target)
    if not moved:
        raise OSError(f"'{written}' is complete but could not be moved to '{path}'")
    session.catalog.refreshByPath(path)
    logger.info("'%s' has a new version.", path)
