"""A store client for tests: every bulk write becomes a file that is moved into place."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterable


class FileClient:
    """A store kept as versioned JSON-lines files under one folder."""

    def __init__(self, root: str):
        self.root = root

    def _write(self, name: str, lines: Iterable[dict]) -> None:
        os.makedirs(self.root, exist_ok=True)
        tmp = os.path.join(self.root, f".{name}.{uuid.uuid4().hex}.tmp")
        with open(tmp, "w", encoding="utf-8") as fh:
            for line in lines:
                fh.write(json.dumps(line, ensure_ascii=False) + "\n")
        os.replace(tmp, os.path.join(self.root, name))

    def upsert(self, items: list[tuple[str, str, list]], version: int, part: int) -> None:
        self._write(f"kv-v{version:012d}-p{part:06d}.jsonl", ({"k": k, "v": v, "o": o} for k, v, o in items))

    def add_members(self, hash_name: str, fields: list[str], version: int, part: int) -> None:
        self._write(f"hash-v{version:012d}-p{part:06d}.jsonl",
                    ({"h": hash_name, "f": f} for f in fields))

    def close(self) -> None:
        pass

    def _lines(self, prefix: str):
        if not os.path.isdir(self.root):
            return
        for name in sorted(os.listdir(self.root)):
            if name.startswith(prefix) and name.endswith(".jsonl"):
                with open(os.path.join(self.root, name), encoding="utf-8") as fh:
                    for line in fh:
                        yield json.loads(line)

    def read(self) -> dict[str, str]:
        """Current content: key -> value, the highest order winning, then the
        later version."""
        out: dict[str, tuple[list, str]] = {}
        for row in self._lines("kv-"):
            if row["k"] not in out or row["o"] >= out[row["k"]][0]:
                out[row["k"]] = row["o"], row["v"]
        return {k: v for k, (_, v) in out.items()}

    def members(self, hash_name: str) -> set[str]:
        """Current fields of one hash."""
        return {row["f"] for row in self._lines("hash-") if row["h"] == hash_name}


def file_client(root: str) -> Callable[[], FileClient]:
    """A picklable factory for ``FileClient`` clients."""
    return lambda: FileClient(root)
