"""Helpers for building test input tables and simulating streaming failures."""

import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.sources import schemas

BASE_TIME = datetime(2025, 6, 2, 12, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after `BASE_TIME`, which is noon UTC on a Monday."""
    return BASE_TIME + timedelta(seconds=seconds)


class InputTables:
    """A directory of input tables. Each call to `add` appends one Parquet file."""

    def __init__(self, folder: Path):
        self.dir = str(folder)

    def add(self, table: str, rows: Sequence[tuple | dict]) -> str:
        """Append rows to a table and return the input directory.

        Rows are tuples in column order, or dicts in which omitted columns default to null.
        """
        schema = to_arrow_schema(StructType.fromDDL(getattr(schemas, table.upper())))
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in rows
        ]
        folder = Path(self.dir) / f"{table}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        # Write and then rename atomically, so a running stream never reads a partial file.
        pq.write_table(pa.Table.from_pylist(records, schema), folder / "_draft")
        (folder / "_draft").rename(
            folder / f"part-{len(list(folder.glob('part*')))}.parquet"
        )
        return self.dir

    def add_backlog(self, table: str, rows: Sequence[tuple], files: int) -> str:
        """Append rows as consecutive files with decreasing modification times, as can happen after a copy."""
        for part in range(files):
            self.add(
                table,
                rows[len(rows) * part // files : len(rows) * (part + 1) // files][::-1],
            )
        for age_minutes, file in enumerate(
            sorted((Path(self.dir) / f"{table}.parquet").iterdir())
        ):
            os.utime(file, (file.stat().st_mtime - 60 * age_minutes,) * 2)
        return self.dir

    def feed(
        self,
        table: str,
        batches: Sequence[Sequence],
        run_stream: Callable[[], DataFrame],
        output_dir: str,
    ) -> DataFrame:
        """Run a stream once per batch of rows. The second batch's commit is removed so that the next run replays it."""
        for batch_idx, rows in enumerate(batches):
            if batch_idx == 2:
                remove_last_checkpoint_commit(output_dir)
            self.add(table, rows)
            result_df = run_stream()
        return result_df


def remove_last_checkpoint_commit(folder: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between a batch's writes and its commit."""
    for commits_dir in Path(folder).rglob("commits"):
        if batch_ids := [
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        ]:
            (commits_dir / str(max(batch_ids))).unlink()
            (commits_dir / f".{max(batch_ids)}.crc").unlink(missing_ok=True)


def count_batches(folder: str) -> int:
    """Return the number of batches the input log was split into. ``folder`` must track exactly one log."""
    (progress_path,) = Path(folder).rglob("admission/progress")
    return max(
        row["first_batch"] + row["batches"]
        for row in pq.read_table(progress_path).to_pylist()
    )


def undo_job_commits(folder: str) -> None:
    """Move part files back under ``_temporary`` to simulate a crash between the task commits and the job commit."""
    for file in list(Path(folder).rglob("part-*")):
        task_dir = file.parent / "_temporary" / "0" / "task_0"
        task_dir.mkdir(parents=True, exist_ok=True)
        file.rename(task_dir / file.name)


def split_into_reversed_thirds(rows: Sequence) -> list[Sequence]:
    """Split rows into consecutive thirds and reverse each, since row order within a file must not matter."""
    return [
        rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3][::-1]
        for part in range(3)
    ]
