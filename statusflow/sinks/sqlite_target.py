"""A file-backed SQLite database as a DB-API target.

Used where the real target is a SQL server the cluster can reach: SQLite is
in-process, so each task opens the file itself.  It suits a single machine or
a shared file system with one writer at a time; production loads pass a
connection factory for their own database instead.
"""

from __future__ import annotations

import sqlite3

RAW_TABLE_DDL = (
    'CREATE TABLE IF NOT EXISTS "{table}" ('
    '"{column}" TEXT NOT NULL CHECK (typeof("{column}") = \'text\'))'
)
LEDGER_DDL = (
    'CREATE TABLE IF NOT EXISTS "{ledger}" (batch_no INTEGER, first_seq INTEGER, last_seq INTEGER, '
    "records INTEGER, outcome TEXT, PRIMARY KEY (batch_no, first_seq))"
)
DEAD_LETTER_DDL = 'CREATE TABLE IF NOT EXISTS "{table}" (seq INTEGER, batch_no INTEGER, payload BLOB, error TEXT)'


class SqliteConnect:
    """Picklable connection factory for a SQLite file.

    The journal file is kept between transactions, which saves the disk one wait per commit.
    """

    def __init__(self, path: str, timeout: float = 120.0):
        self.path = path
        self.timeout = timeout

    def __call__(self):
        conn = sqlite3.connect(self.path, timeout=self.timeout)
        conn.execute("PRAGMA journal_mode=PERSIST")
        return conn


def spread_paths(path: str, files: int) -> list[str]:
    """The files of a database spread over ``files`` files: ``path`` itself if it is one, else numbered ones beside it."""
    return [path] if files == 1 else [f"{path}.{k}" for k in range(files)]


def create_tables(path: str, statements: list[str]) -> None:
    conn = sqlite3.connect(path)
    try:
        for stmt in statements:
            conn.execute(stmt)
        conn.commit()
    finally:
        conn.close()


def query(path: str, sql: str) -> list[tuple]:
    conn = sqlite3.connect(path)
    try:
        return conn.execute(sql).fetchall()
    finally:
        conn.close()
