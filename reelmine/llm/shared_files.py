"""Binary file I/O for tasks, in a directory shared by all executors."""

from __future__ import annotations

import re
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def write_words(path: str, words: np.ndarray) -> None:
    """Write to a unique temporary file and then rename it, so that task retries are safe."""
    file_system, resolved_path = _resolve_filesystem(path)
    file_system.create_dir(resolved_path.rpartition("/")[0])
    temp_path = f"{resolved_path}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream:
        stream.write(pa.py_buffer(words))
    file_system.move(temp_path, resolved_path)


def map_words(path: str) -> np.ndarray:
    """Read a file as 64-bit words, memory-mapped if locally mounted and downloaded otherwise."""
    file_system, resolved_path = _resolve_filesystem(path)
    with file_system.open_input_file(resolved_path) as source:
        return np.frombuffer(source.read_buffer(), "<i8")
