"""Anonymised sources turn back exactly, and the ledger jobs give the same figures on them."""

from collections import Counter

import pytest

from plantledger.jobs.publish import CODE_SETS, anonymised_sources
from plantledger.operators.anonymise import CodeBook, check_key_table, restore_codes
from plantledger.plans.costs import accounting_costs
from plantledger.plans.settlements import SETTLEMENT_COLUMNS, settlement_amounts
from plantledger.sources.tables import LedgerInputs


def counted(table):
    return Counter(map(tuple, table.collect()))


def test_sources_turn_back_and_jobs_still_run(spark, data_root, scratch):
    folder, published, private = f"{data_root}/odd", f"{scratch}/published", f"{scratch}/keys"
    returned = anonymised_sources(spark, folder, published, private)
    before, after, keys = LedgerInputs(spark, folder), LedgerInputs(spark, published), spark.read.parquet(private)
    for name, sets in CODE_SETS.items():
        original, changed = before.table(name), after.table(name)
        assert counted(restore_codes(changed, keys, sets)) == counted(original)
        shown = {r[0] for c in sets for r in changed.select(c).distinct().collect() if r[0]}
        assert not shown & {r.old for r in keys.collect()}
    assert returned.columns == SETTLEMENT_COLUMNS and returned.count() == before.settlements().count()
    amounts = restore_codes(settlement_amounts(returned), keys, {"unit": "unit"})
    assert counted(amounts) == counted(settlement_amounts(before.settlements()))
    costs = restore_codes(accounting_costs(after.cost_balances(), before.denied()), keys, {"unit": "unit", "node": "node"})
    assert counted(costs) == counted(accounting_costs(before.cost_balances(), before.denied()))


def test_codes_are_shared_within_a_set_and_secret(spark):
    rows = spark.createDataFrame([("A", "A"), ("a", " A"), ("Á", None), ("", "A")], "left string, right string")
    sets = {"left": "unit", "right": "unit"}
    first, second = (CodeBook().anonymise(rows, sets).collect() for _ in range(2))
    assert first[0].left == first[0].right == first[3].right and first[3].left == "" and first[2].right is None
    assert len({r.left for r in first} | {first[1].right}) == 5
    assert first[0].left != second[0].left
    other = CodeBook().anonymise(rows, {"left": "unit", "right": "agent"}).first()
    assert other.left != other.right


def test_a_taken_code_is_refused(spark):
    # Made-up key tables: one reuses a new code, one gives out an old code.
    for rows in ([("unit", "A", "X"), ("unit", "B", "X")], [("unit", "A", "B"), ("agent", "B", "Y")]):
        with pytest.raises(AssertionError):
            check_key_table(spark.createDataFrame(rows, "code_set string, old string, new string"))
    check_key_table(spark.createDataFrame([("unit", "A", "X"), ("agent", "A", "Z")], "code_set string, old string, new string"))
