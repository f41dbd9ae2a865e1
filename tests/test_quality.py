"""Constraint report against a brute-force DuckDB version built rule by rule from the same registry."""

from __future__ import annotations

import duckdb
import pytest

from reelpulse.plans import maintenance_jobs as M
from reelpulse.schemas import CHECKS, KEYED_TABLES, NOT_NULL, UNIQUE_KEYS


def brute_force(root: str) -> list[tuple]:
    def t(name):
        return f"read_parquet('{root}/{name}.parquet')"

    q = []
    for name, cols in NOT_NULL.items():
        q += [f"SELECT '{name}', id, 'not_null', '{c}' FROM {t(name)} WHERE {c} IS NULL" for c in cols]
    for name, c, allowed in CHECKS:
        vals = ",".join(f"'{a}'" for a in allowed)
        q.append(f"SELECT '{name}', id, 'check', '{c}' FROM {t(name)} WHERE {c} IS NOT NULL AND {c} NOT IN ({vals})")
    for name in KEYED_TABLES:
        q.append(
            f"SELECT '{name}', id, 'primary_key', 'id' FROM {t(name)} "
            f"WHERE id IN (SELECT id FROM {t(name)} GROUP BY id HAVING COUNT(*) > 1)"
        )
    for name, key in UNIQUE_KEYS:
        k, nn = ",".join(key), " AND ".join(f"{c} IS NOT NULL" for c in key)
        q.append(
            f"SELECT '{name}', id, 'unique', '{k}' FROM {t(name)} WHERE {nn} AND ({k}) IN "
            f"(SELECT ({k}) FROM {t(name)} WHERE {nn} GROUP BY {k} HAVING COUNT(*) > 1)"
        )
    return sorted(tuple(r) for r in duckdb.connect().execute(" UNION ALL ".join(q)).fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validate_constraints_matches_brute_force(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = sorted(tuple(r) for r in M.validate_constraints(spark, root).collect())
    assert got == brute_force(root)


def test_delete_users_leaves_no_orphans_of_removed_rows(spark, data_dir):
    from reelpulse.operators import account_changes as AC
    from reelpulse.operators.quality import orphan_rows
    from reelpulse.sources.tables import Catalog

    c = Catalog(spark, f"{data_dir}/sf0.01")
    before = orphan_rows({t: c.table(t) for t in ("users", "profiles", "watchlist", "watch_history", "comments")})
    out = AC.delete_users(c.users, c.profiles, c.watchlist, c.watch_history, c.comments, c.change_requests)
    after = orphan_rows({t: out[t] for t in ("users", "profiles", "watchlist", "watch_history", "comments")})
    # Deleting never creates an orphan: every orphan afterwards was already one.
    assert after.join(before, ["table_name", "row_id", "column_name"], "left_anti").count() == 0
    report = {r.table_name: r for r in out["report"].collect()}
    assert all(r.rows_before - r.rows_removed == r.rows_after for r in report.values())
