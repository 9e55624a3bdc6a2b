import pytest

from marketlab.operators import transfers as T
from marketlab.plans import ledger
from tests.oracle import assert_same, duck_rows
from tests.test_ledger import txn


def groups_by_search(links):
    """Groups of accounts by following links from one account to the next."""
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    group = {}
    for start in sorted(near, key=lambda name: name.encode()):
        todo = [start]
        while todo:
            at = todo.pop()
            if at not in group:
                group[at] = start
                todo += near[at]
    return group


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_linked_accounts_match_a_search(spark, folder, request):
    folder = request.getfixturevalue(folder)
    links = duck_rows(folder, """SELECT DISTINCT txn_id, name_orig, name_dest, is_fraud FROM money_transfers
                                 WHERE type = 'TRANSFER' AND name_dest IS NOT NULL""")
    group = groups_by_search([link[1:3] for link in links])
    found = {r["account"]: r for r in ledger.linked_account_groups_job(spark, folder).collect()}
    assert {a: r["group_id"] for a, r in found.items()} == group
    transfers, frauds = {}, {}
    for _, a, _, fraud in links:
        transfers[group[a]] = transfers.get(group[a], 0) + 1
        frauds[group[a]] = frauds.get(group[a], 0) + fraud
    for r in found.values():
        assert r["accounts"] == sum(g == r["group_id"] for g in group.values())
        assert (r["transfers"], r["frauds"]) == (transfers[r["group_id"]], frauds[r["group_id"]])


def test_long_chains_and_accounts_linked_to_themselves(spark):
    chain = [{"txn_id": i, "type": "TRANSFER", "name_orig": f"C{i:03}", "name_dest": f"C{i + 1:03}", "is_fraud": i % 2}
             for i in range(60)]
    own = [{"txn_id": 99, "type": "TRANSFER", "name_orig": "X", "name_dest": "X", "is_fraud": 0}]
    others = [{"txn_id": 100, "type": "PAYMENT", "name_orig": "C000", "name_dest": "M", "is_fraud": 1},
              {"txn_id": 101, "type": "TRANSFER", "name_orig": "C000", "name_dest": None, "is_fraud": 1}]
    found = {tuple(r)[1:] for r in T.linked_account_groups(txn(spark, chain * 2 + own + others)).collect()}
    assert found == {("C000", 61, 60, 30), ("X", 1, 1, 0)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_matches_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_same(ledger.transfer_history_features_job(spark, folder), folder, ledger.TRANSFER_HISTORY_FEATURES_SQL, digits=2)


def test_history_looks_back_only(spark):
    rows = [{"txn_id": i, "step": s, "name_orig": "A", "name_dest": d, "amount": a}
            for i, (s, d, a) in enumerate([(1, "B", 5.0), (1, "B", None), (25, "B", 1.0), (26, None, 2.0), (80, "C", 3.0)])]
    found = sorted(tuple(r) for r in T.transfer_history_features(txn(spark, rows + rows[:1])).collect())
    assert found == [(0, 0, 0.0, None, 0, False), (1, 0, 0.0, None, 0, False), (2, 2, 5.0, 24, 2, True),
                     (3, 1, 1.0, 1, None, None), (4, 0, 0.0, 54, 0, False)]
