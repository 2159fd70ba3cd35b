"""Helpers for writing job input files and reading job reports."""

import csv
import gzip
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq


def write_lines(path: Path, lines: list[str]) -> str:
    """Write a text file, compressed if its name ends in ``.gz``."""
    data = "".join(f"{line}\n" for line in lines).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(data) if path.suffix == ".gz" else data)
    return str(path)


def write_csv(path: Path, records: list[dict], header: list[str] | None = None) -> str:
    """Write a CSV with a header. Nulls and empty strings are both written as empty fields."""
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow(header or records[0])
        writer.writerows(record.values() for record in records)
    return str(path)


def write_modified_table(
    source_dir: Path, target_dir: Path, table: str, key: int, **updates
) -> str:
    """Copy a table to ``target_dir``, applying ``updates`` to the row with the given key."""
    original = pq.read_table(source_dir / f"{table}.parquet")
    key_col = original.column_names[0]
    rows = [
        row | updates if row[key_col] == key else row for row in original.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, original.schema), target_dir / f"{table}.parquet"
    )
    return str(target_dir)


def read_report(report_dir: Path) -> list[dict]:
    """Read a JSON Lines report, which must consist of a single part file."""
    (file,) = report_dir.glob("part-*")
    return [json.loads(line) for line in file.read_text().splitlines()]
