"""Session-level helpers: the shared work folder and Hadoop file-system access.

Everything the jobs persist between actions (curated tables, staging copies,
stream checkpoints) lives below the folder the cluster names in
``spark.checkpoint.dir``; that folder is shared by all executors, so a lost
executor never loses data another stage still needs.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder configured as ``spark.checkpoint.dir``.

    On a cluster an unset folder is an error: the jobs never fall back to a
    machine-local temporary folder there.  A single-machine ``local[...]``
    session, where every task shares one disk, gets a fresh temporary
    folder instead.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs_and_path(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool, int, int]]:
    """List a folder as (name, is_dir, length, modification_ms); empty if absent."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        out.append(
            (st.getPath().getName(), bool(st.isDirectory()), int(st.getLen()),
             int(st.getModificationTime()))
        )
    return sorted(out)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Move a file within its file system; an error if it can't be moved."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.rename(hpath, _fs_and_path(spark, target)[1]):
        raise OSError(f"{path} could not be moved to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (overwriting it)."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = _jvm(spark).java.io.BufferedReader(
            _jvm(spark).java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Recursively remove a path this library created earlier in the same job.

    Callers pass only folders they made themselves (staging copies, emptied
    partitions of a table they manage); never a path taken from user input.
    """
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def input_fingerprint(spark: SparkSession, folder: str, names: list[str]) -> str:
    """Stable digest of the named inputs' listing (name, length, modification time)."""
    h = hashlib.sha1()
    for name in sorted(names):
        path = f"{folder.rstrip('/')}/{name}"
        fs, hpath = _fs_and_path(spark, path)
        if not fs.exists(hpath):
            h.update(f"{name}:absent".encode())
            continue
        st = fs.getFileStatus(hpath)
        if st.isDirectory():
            for child, is_dir, length, mtime in list_dir(spark, path):
                h.update(f"{name}/{child}:{is_dir}:{length}:{mtime}".encode())
        else:
            h.update(f"{name}:{st.getLen()}:{st.getModificationTime()}".encode())
    h.update(folder.encode())
    return h.hexdigest()[:16]
