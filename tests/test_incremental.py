"""Incremental runs equal a build from all rows at once, and survive repeats and interruptions."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from creditlake.layers import incremental
from creditlake.layers.context import RunContext
from creditlake.plans.prepared import Prepared
from creditlake.schemas import LOANS


def rows(df):
    return sorted(map(repr, df.collect()))


def loan(credit_id, client_id, day, amount):
    values = dict.fromkeys(LOANS.names) | {
        "credit_id": credit_id, "client_id": client_id, "amount": None if amount is None else Decimal(amount), "balance": Decimal(1),
        "extract_file": f"LOANS_202301{day:02d}_S01.XLSX", "extract_ts": dt.datetime(2023, 1, day),
    }
    return tuple(values.values())


def merged(spark, root, run_id, *loans):
    done = incremental.merge_loans(spark, RunContext(str(root), run_id), spark.createDataFrame(loans, LOANS))
    return tuple(done[c] for c in incremental.FIGURES)


def clients(spark, root):
    return {r.client_id: (r.loans, r.amount) for r in incremental.read_clients(spark, RunContext(str(root))).collect()}


def test_a_loan_that_changes_hands_leaves_its_old_client(spark, tmp_path):
    assert merged(spark, tmp_path, "a", loan("L1", "C1", 2, 10), loan("L1", "C1", 2, 10), loan("L2", None, 2, 5)) == (3, 2, 0, 0, 1)
    assert merged(spark, tmp_path, "b", loan("L1", "C2", 3, None), loan("L2", "C3", 1, 5)) == (2, 0, 1, 1, 2)
    assert clients(spark, tmp_path) == {"C2": (1, None)}
    # A value of zero shows where there was none before.
    assert merged(spark, tmp_path, "c", loan("L1", "C2", 4, 0)) == (1, 0, 1, 0, 1)
    assert clients(spark, tmp_path) == {"C2": (1, Decimal(0))}


def test_a_repeated_run_writes_nothing(spark, tmp_path):
    first = merged(spark, tmp_path, "a", loan("L1", "C1", 2, 10))
    merged(spark, tmp_path, "b", loan("L1", "C1", 3, 20))
    before = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    assert merged(spark, tmp_path, "a", loan("L1", "C1", 2, 10)) == first
    assert {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")} == before


def test_an_interrupted_run_is_finished_when_started_again(spark, tmp_path, monkeypatch):
    merged(spark, tmp_path, "a", loan("L1", "C1", 2, 10))
    with monkeypatch.context() as m:
        m.setattr(incremental, "client_changes", lambda *args: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            merged(spark, tmp_path, "b", loan("L1", "C1", 3, 20))
    assert merged(spark, tmp_path, "b", loan("L1", "C1", 3, 20)) == (1, 0, 1, 0, 1)
    assert clients(spark, tmp_path) == {"C1": (1, Decimal(20))}
    runs_stored = spark.read.parquet(str(tmp_path / "audit" / "control_metadata")).filter(F.col("layer") == "gold")
    assert runs_stored.count() == 2


def test_stored_rows_are_not_shuffled(spark, tmp_path, monkeypatch, capsys):
    merged(spark, tmp_path, "a", loan("L1", "C1", 2, 10), loan("L2", "C2", 2, 10))
    capsys.readouterr()
    write = incremental.write_bucketed
    monkeypatch.setattr(incremental, "write_bucketed", lambda df, *args: (df.explain(), write(df, *args)))
    assert merged(spark, tmp_path, "b", loan("L1", "C2", 3, 20)) == (1, 0, 1, 0, 2)
    plan = capsys.readouterr().out.splitlines()
    depths = [re.search("[A-Z*]", line).start() if re.search("[A-Z*]", line) else 0 for line in plan]
    stored = [i for i, line in enumerate(plan) if "Bucketed: true" in line]
    assert len(stored) == 2
    for i in stored:
        depth = depths[i]
        for line, d in zip(reversed(plan[:i]), reversed(depths[:i])):
            if d < depth:
                assert "Exchange hashpartitioning" not in line
                depth = d
