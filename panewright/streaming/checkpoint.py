"""Read the metadata that a streaming query checkpoints before running each micro-batch.

Spark drops late rows for closed windows and reports only their count. Its checkpoint logs record
each batch's input files and watermark, which is enough to recover those rows.
"""

import json
from urllib.parse import unquote

from panewright.storage import SharedPath

_FILE_OFFSET = "logOffset"


def read_late_event_watermark(checkpoint: SharedPath, batch_id: int) -> int:
    """Return the batch's late-event watermark, in microseconds.

    Windows that end at or before this time accept no rows from the batch.
    """
    if batch_id == 0:
        return 0
    metadata, *_ = _entries(checkpoint / "offsets" / str(batch_id - 1))
    return json.loads(metadata)["batchWatermarkMs"] * 1000


def list_input_files(checkpoint: SharedPath, batch_id: int) -> list[str]:
    """Return the paths that the batch reads from all file sources."""
    start_offsets, end_offsets = (
        _read_file_offsets(checkpoint, n) for n in (batch_id - 1, batch_id)
    )
    paths = []
    for source_id, end_offset in end_offsets.items():
        log_dir = checkpoint / "sources" / str(source_id)
        for offset in range(start_offsets.get(source_id, -1) + 1, end_offset + 1):
            log_path = log_dir / str(offset)
            compact_path = log_dir / f"{offset}.compact"
            files = map(
                json.loads, _entries(log_path if log_path.exists() else compact_path)
            )
            paths += [
                unquote(file["path"]) for file in files if file["batchId"] == offset
            ]
    return paths


def _read_file_offsets(checkpoint: SharedPath, batch_id: int) -> dict[int, int]:
    if batch_id < 0:
        return {}
    _, *offsets = _entries(checkpoint / "offsets" / str(batch_id))
    logged_sources = set((checkpoint / "sources").names())
    return {
        source_id: json.loads(offset)[_FILE_OFFSET]
        for source_id, offset in enumerate(offsets)
        if _FILE_OFFSET in offset and str(source_id) in logged_sources
    }


def _entries(log_path: SharedPath) -> list[str]:
    version, *entries = log_path.read_lines()
    if version != "v1":
        raise ValueError(f"{log_path.uri} has the unknown format {version}")
    return entries
