"""Direct binary file I/O from Spark tasks, on any filesystem that Arrow supports.

Each task attempt writes to a unique filename and returns that name as a row. Spark commits the rows
of only one attempt, so files from failed or speculative attempts are never listed or read.
"""

from typing import BinaryIO
from uuid import uuid4

from pyspark import TaskContext

from bateia.operators.tasks import resolve_arrow_path


def task_attempt_filename(suffix: str) -> str:
    """Return a unique filename for the current task attempt. Filenames sort by partition id."""
    return f"{TaskContext.get().partitionId():08d}-{uuid4().hex}{suffix}"


def create(path: str) -> BinaryIO:
    """Create a file and open it for writing."""
    filesystem, fs_path = resolve_arrow_path(path)
    return filesystem.open_output_stream(fs_path, compression=None)


def open_seekable(path: str) -> BinaryIO:
    """Open an existing file for random-access reads."""
    filesystem, fs_path = resolve_arrow_path(path)
    return filesystem.open_input_file(fs_path)
