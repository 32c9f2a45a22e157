"""Column expressions over '/'-separated paths: corpus paths, safety checks, renditions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quarantine reasons, in the order they are tested.
NULL_PATH = "null_path"
NULL_REPO = "null_repo"
ABSOLUTE_PATH = "absolute_path"
PARENT_SEGMENT = "parent_segment"


def normalize_path(path: Column) -> Column:
    """Drop empty and '.' segments, which removes './' parts and doubled slashes."""
    segments = F.split(path, "/")
    kept = F.filter(segments, lambda s: (s != F.lit("")) & (s != F.lit(".")))
    return F.array_join(kept, "/")


def join_path(*parts: Column | str) -> Column:
    """Normalized '/'-join of the parts; null when any part is null."""
    cols = []
    for i, part in enumerate(parts):
        if i:
            cols.append(F.lit("/"))
        cols.append(F.lit(part) if isinstance(part, str) else part)
    return normalize_path(F.concat(*cols))


def has_parent_segment(path: Column) -> Column:
    """True when some '/'-segment is exactly '..'."""
    return F.coalesce(F.exists(F.split(path, "/"), lambda s: s == F.lit("..")), F.lit(False))


def quarantine_reason(path: Column, repo: Column, root: Column | None = None) -> Column:
    """First reason that keeps a document from being stored at a safe path, or null."""
    unsafe = has_parent_segment(path) | has_parent_segment(repo)
    if root is not None:
        unsafe = unsafe | has_parent_segment(root)
    return (
        F.when(path.isNull(), F.lit(NULL_PATH))
        .when(repo.isNull(), F.lit(NULL_REPO))
        .when(path.startswith("/"), F.lit(ABSOLUTE_PATH))
        .when(unsafe, F.lit(PARENT_SEGMENT))
    )


def file_name(path: Column) -> Column:
    """Part of a path after its last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def segment(path: Column, index: int) -> Column:
    """The ``index``-th (0-based) '/'-segment, or null."""
    return F.get(F.split(path, "/"), index)


def last_suffix(name: Column) -> Column:
    """Text from the last '.' of a file name, when that '.' is not its first character."""
    return F.regexp_extract(name, r"(?s)^.+(\.[^.]*)$", 1)


def without_last_suffix(path: Column) -> Column:
    """The path with the last suffix of its file name removed ('a/v1.2.dita' -> 'a/v1.2')."""
    suffix = last_suffix(file_name(path))
    return F.left(path, F.length(path) - F.length(suffix))


def shard_index(shard: Column) -> Column:
    """The number NNNNN in a shard name 'train-NNNNN-of-MMMMM...', or null."""
    digits = F.regexp_extract(shard, r"train-(\d+)-of-", 1)
    return F.when(digits != "", digits.cast("bigint"))
