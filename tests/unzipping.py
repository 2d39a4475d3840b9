"""Reference implementation that reads archive members sequentially to produce expected test results."""

import io
import zipfile
import zlib
from pathlib import Path

import pyarrow.parquet as pq

from marketbars.queries import steps_sql
from tests import made_up
from tests.comparison import as_tuples, run_sql


def unzip_all(data_dir: str) -> list[tuple[int, str | None, bytes | None]]:
    """Return (archive_id, path, content) for every archive member.

    Content is None for a corrupt member. An unreadable archive produces a single (archive_id, None, None) entry.
    """
    members = []
    for row in pq.read_table(f"{data_dir}/price_archives.parquet").to_pylist():
        if not zipfile.is_zipfile(io.BytesIO(row["zip_bytes"])):
            members.append((row["archive_id"], None, None))
            continue
        archive = zipfile.ZipFile(io.BytesIO(row["zip_bytes"]))
        for path in (name for name in archive.namelist() if not name.endswith("/")):
            try:
                members.append((row["archive_id"], path, archive.read(path)))
            except (zipfile.BadZipFile, zlib.error):
                members.append((row["archive_id"], path, None))
    return members


def read_unzipped(data_dir: str, tmp_dir: Path) -> tuple[list[tuple], dict[str, list]]:
    """Return the price rows and a mapping from each symbol to its listed security names.

    Price rows start with the archive ID and file path, and are ordered by archive ID, path and line number.
    """
    members = unzip_all(data_dir)
    price_rows, names_by_symbol = [], {}
    for current_id in sorted({archive_id for archive_id, _, _ in members}):
        valid_members = [
            (path, content)
            for archive_id, path, content in members
            if archive_id == current_id and content
        ]
        files = [
            {"file_path": path, "file_text": content} for path, content in valid_members
        ]
        pq.write_table(
            made_up.table("price_files", files), tmp_dir / "price_files.parquet"
        )
        sorted_prices = run_sql(
            str(tmp_dir), f"{steps_sql.PRICE_ROWS} ORDER BY file_path, line_no"
        )
        price_rows += [(current_id, *row) for row in as_tuples(sorted_prices)]
        for symbol, name in as_tuples(run_sql(str(tmp_dir), steps_sql.LISTINGS)):
            names_by_symbol.setdefault(symbol, []).append(name)
    return price_rows, names_by_symbol
