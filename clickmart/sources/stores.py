"""Files that Python tasks read or write themselves, in the stores that Spark uses."""

from __future__ import annotations

from pyarrow import fs


def arrow_location(uri: str) -> str:
    """Where Arrow finds the file that Spark calls ``uri``: a local path or a URI.

    Both name some stores differently, and ``dbfs:/`` is mounted as a folder.
    """
    scheme, found, path = uri.partition(":/")
    if not found or scheme in ("file", "dbfs"):
        return ("/dbfs" if scheme == "dbfs" else "") + "/" + (path if found else uri).lstrip("/")
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}:/{path}"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The store of ``uri`` and the path in it."""
    location = arrow_location(uri)
    return fs.FileSystem.from_uri(location) if "://" in location else (fs.LocalFileSystem(), location)
