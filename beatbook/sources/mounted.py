"""Read files on a mounted file system that Spark's text reader would skip or alter.

Spark skips files whose names start with `_` or `.`, and strips the byte order mark (BOM).
"""

from codecs import BOM_UTF8
from collections.abc import Iterator
from pathlib import Path

from beatbook.sources.pieces import CHUNK_STRIDE
from beatbook.sources.web import RANGE_BYTES

HIDDEN_PREFIXES = ("_", ".")


def _starts_with_bom(path: Path) -> bool:
    with path.open("rb") as stream:
        return stream.read(len(BOM_UTF8)) == BOM_UTF8


class MountedFiles:
    """A file, or the visible files under a folder in name order, split into byte ranges."""

    def __init__(self, path: Path, range_bytes: int = RANGE_BYTES) -> None:
        def is_visible(file: Path) -> bool:
            return not any(
                name.startswith(HIDDEN_PREFIXES)
                for name in file.relative_to(path).parts
            )

        files = sorted(
            filter(Path.is_file, filter(is_visible, [path, *path.rglob("*")]))
        )
        self.suit_spark = not any(
            file.name.startswith(HIDDEN_PREFIXES) or _starts_with_bom(file)
            for file in files
        )
        self._ranges = [
            (str(file), start, start + range_bytes)
            for file in files
            for start in range(0, file.stat().st_size, range_bytes)
        ]
        self.pieces = len(self._ranges)

    def lines(self, chunk_index: int) -> Iterator[tuple[int, bytes]]:
        """Yield (position, bytes) for each line starting in a range, even if it ends beyond it."""
        path, start, end = self._ranges[chunk_index]
        with open(path, "rb") as stream:
            offset = stream.seek(start - 1) + len(stream.readline()) if start else 0
            while offset < end and (line := stream.readline()):
                yield chunk_index * CHUNK_STRIDE + offset - start, line.removesuffix(
                    b"\n"
                )
                offset += len(line)
