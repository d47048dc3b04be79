"""Opening files in shared storage from inside tasks, by the same addresses that Spark uses."""

from __future__ import annotations

import re

from pyarrow import fs


def open_location(location: str) -> tuple[fs.FileSystem, str]:
    """File system and path of an address such as ``file:/x``, ``hdfs://host/x`` or ``/x``."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", location))
