"""Access to files on shared storage from executor tasks."""

import re
from urllib.parse import quote, urlsplit

from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an HDFS, S3, GCS or mounted path to a PyArrow filesystem and a path within it."""
    if not urlsplit(path).scheme:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))
