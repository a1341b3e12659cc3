"""Bounded lists: every row in exactly one list, no list above its size."""

import pytest

from marmot.operators import documents, hierarchy, reports
from marmot.operators.chunks import chunked_lists
from marmot.plans import bios, customers, trees
from marmot.sources.tables import read_table


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_purchase_chunks_flatten_back(spark, odd, size):
    purchases = read_table(spark, odd, "purchases")
    chunks = reports.customer_purchase_chunks(purchases, size)
    rows = chunks.collect()
    assert all(r.n == len(r.purchases) <= size for r in rows)
    assert len({(r.cid, r.chunk) for r in rows}) == len(rows)
    want = (reports.known_buyer_purchases(purchases)
            .select("tid", "cid", "total", "num_items", "ts"))
    assert sorted(reports.unnest_purchase_bags(chunks).collect()) == sorted(want.collect())


def test_birth_year_chunks_hold_the_ids_of_their_year(spark, sf0001):
    whole = {r.year: sorted(r.ids) for r in bios.ids_by_birth_year(spark, sf0001).collect()}
    found = {}
    for r in documents.birth_year_id_chunks(bios._docs(spark, sf0001), 5).collect():
        assert r.n == len(r.ids) <= 5
        found.setdefault(r.year, []).extend(r.ids)
    assert {year: sorted(ids) for year, ids in found.items()} == whole


def test_equal_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a")] * 10 + [(None, "b")], "k int, v string")
    assert sorted(r.n for r in chunked_lists(rows, "k", "v", 4).collect()) == [2, 4, 4]
    assert chunked_lists(rows.limit(0), "k", "v", 4).collect() == []


def test_peers_names_and_siblings_in_bounded_lists(spark, sf0001):
    accounts, purchases = read_table(spark, sf0001, "accounts"), read_table(spark, sf0001, "purchases")
    names = reports.least_active_name_chunks(accounts, purchases, 3).collect()
    (whole,) = customers.least_active_names(spark, sf0001).collect()
    assert ",".join(sorted(name for r in names for name in r.names)) == whole.names
    assert {r.purchases for r in names} == {whole.n}

    peers = documents.contrib_peer_chunks(bios._docs(spark, sf0001), bios.ANCHOR_ID, 3).collect()
    found = {}
    for r in peers:
        found.setdefault(r.contribution, []).extend(r.people)
    assert {k: sorted(map(repr, people)) for k, people in found.items()} == {
        r.contribution: sorted(map(repr, r.people)) for r in bios.contrib_peers(spark, sf0001).collect()}

    lists = read_table(spark, sf0001, "tree_children")
    children = hierarchy.sibling_chunks(lists, 3).collect()
    family = {}
    for r in children:
        family.setdefault(r.parent, set()).update(r.children)
    pairs = {(a, b) for nodes in family.values() for a in nodes for b in nodes if a != b}
    assert {tuple(r) for r in trees.tree_siblings(spark, sf0001).collect()} == pairs
    assert all(r.n <= 3 for r in [*names, *peers, *children])


def test_rows_of_a_busy_key_are_not_gathered(spark):
    rows = spark.range(50).selectExpr("IF(id < 40, 1, id) AS k", "id AS v")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        chunks = chunked_lists(rows, "k", "v", 4)
        found = chunks.collect()
        assert "SortMergeJoin" not in chunks._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(v for r in found for v in r["items"]) == list(range(50))
    assert max(r.n for r in found) <= 4
