"""Single-file I/O on executors, for file names that Spark's built-in data sources cannot handle."""

import posixpath
import sys
import uuid
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _resolve_filesystem(qualified_path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(qualified_path, safe="/:@").replace("s3a:", "s3:", 1)
    )


def read_file(qualified_path: str) -> bytes:
    fs, path = _resolve_filesystem(qualified_path)
    with fs.open_input_stream(path, compression=None) as stream:
        return stream.read()


def write_file(qualified_dir: str, path: str, content: bytes) -> None:
    fs, base_dir = _resolve_filesystem(qualified_dir)
    # Paths come from the input data, so sanitize them to prevent path traversal.
    segments = [
        "_" if segment in ("", ".", "..") else segment for segment in path.split("/")
    ]
    target_path = posixpath.join(base_dir, *segments)
    fs.create_dir(posixpath.dirname(target_path))
    # Write then rename, so a failed or retried task never leaves a partial file at the target path.
    temp_path = f"{posixpath.dirname(target_path)}/_temporary-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, target_path)
