"""Build multi-file stream inputs from a table, one file per arrival."""

from __future__ import annotations

import os

import pyarrow.parquet as pq


def split_table(src_dir: str, name: str, dest: str, parts: int, order: str,
                first: int = 0, last: int | None = None) -> list[str]:
    """Write ``name`` sorted by ``order`` as ``parts`` files
    ``<name>-<k>.parquet`` in ``dest`` (only parts ``first..last-1``), with
    increasing modification times so a file stream reads them in order."""
    os.makedirs(dest, exist_ok=True)
    t = pq.read_table(f"{src_dir}/{name}.parquet").sort_by(order)
    n = t.num_rows
    paths = []
    last = parts if last is None else last
    for k in range(first, last):
        lo, hi = n * k // parts, n * (k + 1) // parts
        p = f"{dest}/{name}-{k:03d}.parquet"
        pq.write_table(t.slice(lo, hi - lo), p)
        os.utime(p, (1_700_000_000 + k, 1_700_000_000 + k))
        paths.append(p)
    return paths
