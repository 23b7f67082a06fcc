"""Files that tasks write and read on shared storage."""

from __future__ import annotations

import re

import pyarrow.fs as fs


def storage(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder named by path or URI, and the folder's path there.

    Hadoop's names for S3, ``s3a`` and ``s3n``, mean the same buckets. Region
    and credentials come from the executors' AWS settings.
    """
    if folder.startswith("/"):
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+", "file:///", folder)))
