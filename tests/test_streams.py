"""Streaming jobs over a landing folder split into several files, stopped and restarted.

Each landed table is cut into three files by row position; the stream first
sees two of them, is restarted from its checkpoint after the third lands, and
must end with the same table as the batch job over everything.
"""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from wattgrid.plans import demand
from wattgrid.sinks.tables import read_parts, write_part


def _land(src: str, folder: str, parts: int = 3):
    """Cut ``src`` into ``parts`` files (rows dealt round-robin, so slots span files); return their paths."""
    t = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    idx = np.arange(t.num_rows)
    paths = []
    for p in range(parts):
        paths.append(os.path.join(folder, f"part-{p}.parquet"))
        pq.write_table(t.take(idx[idx % parts == p]), paths[-1])
    return paths


def _staged(tmp_path, src, name):
    """Land all but the last part now; return (landing folder, the held-back part's writer)."""
    full = tmp_path / f"{name}-parts"
    parts = _land(src, str(full))
    landing = tmp_path / f"{name}-landing"
    landing.mkdir()
    for p in parts[:-1]:
        os.link(p, landing / os.path.basename(p))

    def land_last():
        os.link(parts[-1], landing / os.path.basename(parts[-1]))

    return str(landing), land_last


def _expected_revisions(pdf: pd.DataFrame) -> pd.DataFrame:
    key = ["series_id", "date", "period"]
    ordered = pdf.sort_values(["fetched_at", "demand", "tcl", "transmission_loss", "solar", "source"],
                              na_position="first", kind="stable")
    best = ordered.groupby(key, as_index=False).tail(1).set_index(key)
    out = best[["demand", "tcl", "transmission_loss", "solar", "source"]].copy()
    g = pdf.groupby(key)["fetched_at"]
    out["versions"] = g.nunique()
    out["last_fetched_at"] = g.max()
    return out.sort_index()


@pytest.mark.parametrize("table", ["zone_demand"])
def test_landing_split_keeps_every_row(odd_dir, tmp_path, table):
    parts = _land(f"{odd_dir}/{table}.parquet", str(tmp_path / "split"))
    assert sum(pq.read_metadata(p).num_rows for p in parts) == pq.read_metadata(f"{odd_dir}/{table}.parquet").num_rows


def _replay_last_batch(checkpoint):
    """Forget that the last batch finished, as if the job had stopped just before noting it."""
    last = max(int(f) for f in os.listdir(f"{checkpoint}/commits") if f.isdigit())
    os.remove(f"{checkpoint}/commits/{last}")
    crc = f"{checkpoint}/commits/.{last}.crc"
    if os.path.exists(crc):
        os.remove(crc)
