"""Small hand-built project tables for operator tests.

Every name, address and body here is made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

from civicsift import config
from civicsift.sources.tables import SCHEMAS

HEADER = "prefecture,city,number,address,name,lat,long"
HEADER_NOTE = HEADER + ",note"


def folder(id_, parent, name, trashed=False):
    return (id_, parent, name, config.FOLDER_MIME, None, None, trashed, None)


def file(id_, parent, name, size=100, modified_at=datetime(2025, 7, 10), trashed=False,
         mime="text/csv"):
    return (id_, parent, name, mime, size, modified_at, trashed, None)


def shortcut(id_, parent, name, target):
    return (id_, parent, name, config.SHORTCUT_MIME, None, None, False, target)


def body(*lines: str, encoding: str = "utf-8", bom: bool = False, end: str = "\n") -> bytes:
    text = end.join(lines) + end
    data = text.encode(encoding)
    return (b"\xef\xbb\xbf" + data) if bom else data


class World:
    """Registry rows, inventory items, bodies, exemptions and geocodes."""

    def __init__(self, spark):
        self.spark = spark
        self.sheet = []
        self.items = [folder("ROOT", None, config.SOURCE_ROOT_NAME)]
        self.bodies = []
        self.exempt = []
        self.geo = []
        self.ledger = []
        self.changes = []

    def group(self, row_num, pref, city, folder_id, status=config.STATUS_COMPLETE,
              pref_folder=None):
        pf = pref_folder or f"P-{pref}"
        if not any(i[0] == pf for i in self.items):
            self.items.append(folder(pf, "ROOT", pref))
        self.items.append(folder(folder_id, pf, city))
        self.sheet.append((row_num, pref, city, status, folder_id, None))
        return self

    def csv(self, file_id, folder_id, name, content: bytes, **kw):
        self.items.append(file(file_id, folder_id, name, size=len(content), **kw))
        self.bodies.append((file_id, content))
        return self

    def df(self, name):
        rows = {"sheet_rows": self.sheet, "drive_items": self.items, "csv_bodies": self.bodies,
                "exemptions": self.exempt, "geocodes": self.geo, "backup_ledger": self.ledger,
                "drive_changes": self.changes}[name]
        return self.spark.createDataFrame(rows, SCHEMAS[name])

    def tables(self):
        return {n: self.df(n) for n in SCHEMAS}
