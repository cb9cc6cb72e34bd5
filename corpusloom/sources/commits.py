"""A log of numbered commits in a shared folder: what is in it is visible, all else is not.

Writers put their files anywhere under names of their own. One small file then
names them, and it appears whole or not at all. Two writers cannot both write
the same number: the second one learns that it was late and can look again.
"""

from __future__ import annotations

import json
import os
import uuid


class CommitLog:
    """Commits ``1.json``, ``2.json``, ... under ``folder``, a path that all writers share."""

    def __init__(self, folder: str):
        self.folder = folder

    def _path(self, number: int) -> str:
        return os.path.join(self.folder, f"{number:012d}.json")

    def entries(self) -> list[dict]:
        """All commits in order."""
        found = []
        while os.path.exists(self._path(len(found) + 1)):
            with open(self._path(len(found) + 1), encoding="utf-8") as fh:
                found.append(json.load(fh))
        return found

    def add(self, number: int, entry: dict) -> bool:
        """Write commit ``number``; false if another writer has done so before."""
        os.makedirs(self.folder, exist_ok=True)
        draft = os.path.join(self.folder, f".{uuid.uuid4().hex}")
        with open(draft, "w", encoding="utf-8") as fh:
            json.dump(entry, fh)
            fh.flush()
            os.fsync(fh.fileno())
        try:
            os.link(draft, self._path(number))
        except FileExistsError:
            return False
        finally:
            os.remove(draft)
        return True
